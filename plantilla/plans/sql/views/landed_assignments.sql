-- uses: csv_records
SELECT archivo_id, position, email, proyecto, AS_INTEGER(hours) AS horas_trabajadas, rol FROM (
    SELECT archivo_id, position,
           fields[list_position(header, 'email')] AS email,
           fields[list_position(header, 'proyecto')] AS proyecto,
           fields[list_position(header, 'horas_trabajadas')] AS hours,
           fields[list_position(header, 'rol')] AS rol
    FROM csv_records WHERE source_table = 'proyectos_csv'
)
