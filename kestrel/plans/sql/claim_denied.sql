-- Last denial by sequence, kept unless a notice or re-analysis has a greater evento_id.
SELECT DISTINCT e.sinistro_id, e.evento_id, CAST(e.dt_evento AS DATE) AS data_evento
FROM claim_event e
WHERE e.evento_bb_id = 1140
  AND e.evento_id = (SELECT max(x.evento_id) FROM claim_event x WHERE x.sinistro_id = e.sinistro_id AND x.evento_bb_id = 1140)
  AND NOT EXISTS (SELECT 1 FROM claim_event y WHERE y.sinistro_id = e.sinistro_id
                  AND y.evento_bb_id IN (1100, 1190) AND y.evento_id > e.evento_id)
