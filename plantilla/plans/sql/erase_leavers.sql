-- uses: judged_rows, usable_changes
WITH leavers AS (
    SELECT trim(ASCII_LOWER(email), ' ') AS address FROM usable_changes
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY vigente_desde DESC, cambio_id DESC) = 1
        AND operacion = 'baja'
)
SELECT source_table, seq, email FROM judged_rows ANTI JOIN leavers ON trim(ASCII_LOWER(email), ' ') = address
