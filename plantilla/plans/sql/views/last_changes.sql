-- uses: usable_changes
SELECT * FROM usable_changes
QUALIFY row_number() OVER (PARTITION BY email ORDER BY vigente_desde DESC, cambio_id DESC) = 1
