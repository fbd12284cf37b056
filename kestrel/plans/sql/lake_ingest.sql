-- Landed events with the change tag and the export year and month.
SELECT *, 'I' AS op, CAST(year(data_exportacao) AS INTEGER) AS ano, CAST(month(data_exportacao) AS INTEGER) AS mes
FROM claim_event
