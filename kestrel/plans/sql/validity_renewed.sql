-- Enrolments: one year after the last type-202 renewal request (or the start), in force at 2023-01-01.
WITH e AS (
  SELECT c.proposta_id,
         coalesce((SELECT max(a.dt_pedido_endosso) FROM amendment a
                   WHERE a.proposta_id = c.proposta_id AND a.tp_endosso_id = 202), c.dt_inicio_vigencia)
           + INTERVAL 1 YEAR AS renewed_until
  FROM contract c WHERE c.tipo = 'E')
SELECT proposta_id, renewed_until,
       coalesce(renewed_until + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00', false) AS valid
FROM e
