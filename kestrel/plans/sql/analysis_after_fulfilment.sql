-- Origin D: every request has a later fulfilment (latest of the first-fulfilment days); origin V: inspection completed.
WITH req AS (SELECT DISTINCT sinistro_id, evento_id FROM claim_event WHERE evento_bb_id = 1130),
ff AS (SELECT q.sinistro_id, q.evento_id,
              (SELECT min(CAST(f.dt_evento AS DATE)) FROM claim_event f
               WHERE f.sinistro_id = q.sinistro_id AND f.evento_bb_id IN (1110, 1201) AND f.evento_id > q.evento_id) AS d
       FROM req q),
dd AS (SELECT sinistro_id, 'D' AS origem, max(d) AS data_evento FROM ff GROUP BY sinistro_id HAVING count(*) = count(d)),
r AS (SELECT sinistro_id, max(dt_pedido_vistoria) AS r FROM claim_inspection GROUP BY sinistro_id),
k AS (SELECT i.sinistro_id, r.r, max(i.dt_parecer_vistoria) AS rep
      FROM claim_inspection i JOIN r ON i.sinistro_id = r.sinistro_id AND i.dt_pedido_vistoria = r.r
      WHERE i.dt_parecer_vistoria IS NOT NULL GROUP BY i.sinistro_id, r.r),
vv AS (SELECT k.sinistro_id, 'V' AS origem, CAST(k.rep AS DATE) AS data_evento FROM k
       WHERE NOT EXISTS (SELECT 1 FROM claim_event e WHERE e.sinistro_id = k.sinistro_id
                         AND e.evento_bb_id IN (1100, 1190) AND CAST(e.dt_evento AS DATE) > CAST(k.r AS DATE)))
SELECT * FROM dd UNION ALL SELECT * FROM vv
