-- Claims notified in 2022, tagged 'U' with the export time.
SELECT *, 'U' AS op, TIMESTAMP '2023-01-01 00:00:00' AS data_exportacao FROM claim
WHERE dt_aviso_sinistro >= TIMESTAMP '2022-01-01 00:00:00' AND dt_aviso_sinistro < TIMESTAMP '2023-01-01 00:00:00'
