-- Claims with an event row exported in (2022-10-01, 2023-01-01], late rows included.
SELECT DISTINCT sinistro_id FROM claim_event
WHERE data_exportacao > TIMESTAMP '2022-10-01 00:00:00' AND data_exportacao <= TIMESTAMP '2023-01-01 00:00:00'
