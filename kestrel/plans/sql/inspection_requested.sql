-- Latest inspection request day unless a notice or re-analysis falls on a later day.
WITH r AS (SELECT sinistro_id, max(dt_pedido_vistoria) AS r FROM claim_inspection GROUP BY sinistro_id)
SELECT r.sinistro_id, CAST(r.r AS DATE) AS data_evento FROM r
WHERE NOT EXISTS (SELECT 1 FROM claim_event e WHERE e.sinistro_id = r.sinistro_id
                  AND e.evento_bb_id IN (1100, 1190) AND CAST(e.dt_evento AS DATE) > CAST(r.r AS DATE))
