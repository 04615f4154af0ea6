SELECT * RENAME (antiguedad AS "antigüedad") FROM empleados
