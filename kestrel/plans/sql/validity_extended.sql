-- Policies: effective end after type-314 amendments and whether it is in force at 2023-01-01.
WITH e AS (
  SELECT c.proposta_id,
         CASE WHEN EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = c.proposta_id AND a.tp_endosso_id = 314)
              THEN (SELECT max(coalesce(a.dt_fim_vigencia_end, c.dt_fim_vigencia)) FROM amendment a
                    WHERE a.proposta_id = c.proposta_id AND a.tp_endosso_id = 314)
              ELSE c.dt_fim_vigencia END AS effective_end
  FROM contract c WHERE c.tipo = 'A')
SELECT proposta_id, effective_end,
       coalesce(effective_end + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00', false) AS valid
FROM e
