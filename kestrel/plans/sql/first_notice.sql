-- First notice (code 1100) of each claim by event sequence.
SELECT DISTINCT e.sinistro_id, e.evento_id, e.dt_evento
FROM claim_event e
WHERE e.evento_bb_id = 1100
  AND e.evento_id = (SELECT min(x.evento_id) FROM claim_event x
                     WHERE x.sinistro_id = e.sinistro_id AND x.evento_bb_id = 1100)
