-- uses: csv_records
SELECT archivo_id, position,
       fields[list_position(header, 'nombre')] AS nombre,
       fields[list_position(header, 'email')] AS email,
       fields[list_position(header, 'departamento')] AS departamento,
       fields[list_position(header, 'puesto')] AS puesto,
       fields[list_position(header, 'sueldo')] AS sueldo,
       fields[coalesce(list_position(header, 'antigüedad'), list_position(header, 'antiguedad'))] AS antiguedad
FROM csv_records WHERE source_table = 'empleados_csv'
