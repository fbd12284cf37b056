-- Claims with a contract period valid at 2023-01-01 (a null end is never valid).
SELECT cl.sinistro_id, cl.proposta_id, c.dt_inicio_vigencia, c.dt_fim_vigencia
FROM claim cl JOIN contract c ON c.proposta_id = cl.proposta_id
WHERE c.tipo IS NOT NULL AND c.dt_inicio_vigencia <= TIMESTAMP '2023-01-01 00:00:00'
  AND TIMESTAMP '2023-01-01 00:00:00' < c.dt_fim_vigencia + INTERVAL 1 DAY
