-- Report day of the latest request, judged for supersession by the request day.
WITH r AS (SELECT sinistro_id, max(dt_pedido_vistoria) AS r FROM claim_inspection GROUP BY sinistro_id),
k AS (SELECT i.sinistro_id, r.r, max(i.dt_parecer_vistoria) AS rep
      FROM claim_inspection i JOIN r ON i.sinistro_id = r.sinistro_id AND i.dt_pedido_vistoria = r.r
      WHERE i.dt_parecer_vistoria IS NOT NULL GROUP BY i.sinistro_id, r.r)
SELECT k.sinistro_id, CAST(k.rep AS DATE) AS data_evento FROM k
WHERE NOT EXISTS (SELECT 1 FROM claim_event e WHERE e.sinistro_id = k.sinistro_id
                  AND e.evento_bb_id IN (1100, 1190) AND CAST(e.dt_evento AS DATE) > CAST(k.r AS DATE))
