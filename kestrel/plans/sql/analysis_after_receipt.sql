-- First documents received after the first notice, when nothing reopened or requested more after it.
WITH n AS (SELECT sinistro_id, min(evento_id) AS n FROM claim_event WHERE evento_bb_id = 1100 GROUP BY sinistro_id)
SELECT n.sinistro_id, min(CAST(e.dt_evento AS DATE)) AS data_evento
FROM n JOIN claim_event e ON e.sinistro_id = n.sinistro_id AND e.evento_bb_id = 1110 AND e.evento_id > n.n
WHERE NOT EXISTS (SELECT 1 FROM claim_event b WHERE b.sinistro_id = n.sinistro_id
                  AND b.evento_bb_id IN (1100, 1190, 1130) AND b.evento_id > n.n)
GROUP BY n.sinistro_id
