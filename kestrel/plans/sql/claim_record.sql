-- Each in-scope claim with its current external id, open estimate, paid total and open coverages.
WITH scope AS ({claim_scope}),
paid AS ({claim_paid_total}),
external AS (
    SELECT sinistro_id, sinistro_bb, row_number() OVER (PARTITION BY sinistro_id ORDER BY dt_inicio_vigencia DESC NULLS LAST, sinistro_bb DESC) AS n
    FROM claim_child WHERE fonte = 'claim_external_id' AND sinistro_bb IS NOT NULL AND dt_fim_vigencia IS NULL),
covered AS (
    SELECT DISTINCT sinistro_id, tp_cobertura_id, val_estimativa FROM claim_child WHERE fonte = 'coverage' AND dt_fim_vigencia IS NULL)
SELECT s.sinistro_id,
       coalesce((SELECT e.sinistro_bb FROM external e WHERE e.sinistro_id = s.sinistro_id AND e.n = 1), 0) AS sinistro_bb,
       CAST(coalesce((SELECT max(val_estimado) FROM claim_child e WHERE e.sinistro_id = s.sinistro_id AND e.fonte = 'claim_estimate'
                      AND e.item_val_estimativa = 1 AND e.dt_fim_estimativa IS NULL), 0) AS DECIMAL(18,2)) AS valor_estimado,
       paid.valor_pago,
       coalesce((SELECT list({'tp_cobertura_id': tp_cobertura_id, 'val_estimativa': val_estimativa}
                             ORDER BY tp_cobertura_id NULLS LAST, val_estimativa NULLS LAST)
                 FROM covered c WHERE c.sinistro_id = s.sinistro_id), []) AS coberturas
FROM scope s JOIN paid USING (sinistro_id)
