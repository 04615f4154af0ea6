-- Each usable change, once.
SELECT DISTINCT * FROM empleados_cambios
WHERE operacion IN ('alta', 'cambio', 'baja') AND vigente_desde IS NOT NULL AND FILLED(email)
