-- Pending latest inspection overtaken by an effective payment or a standing denial.
WITH pe AS (SELECT DISTINCT evento_id, sinistro_id, num_recibo FROM claim_event WHERE evento_bb_id = 1152),
eff AS (
  SELECT pe.sinistro_id, pe.evento_id, p.acerto_id, pe.num_recibo,
         CAST(p.val_acerto + coalesce(p.val_correcao, 0) AS DECIMAL(18,2)) AS val_pago,
         CAST(p.dt_recebimento_cliente AS DATE) AS data_efetivacao
  FROM pe JOIN claim_payment p ON p.sinistro_id = pe.sinistro_id AND p.num_recibo = pe.num_recibo
  WHERE p.situacao_op = 'a' AND p.item_val_estimativa = 1
    AND p.dt_recebimento_cliente IS NOT NULL AND p.voucher_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM claim_event r WHERE r.sinistro_id = pe.sinistro_id
                    AND r.evento_bb_id IN (1154, 1156) AND r.num_recibo = pe.num_recibo)
    AND NOT EXISTS (SELECT 1 FROM claim_event s WHERE s.sinistro_id = pe.sinistro_id
                    AND s.evento_bb_id IN (1100, 1190) AND s.evento_id > pe.evento_id)),
den AS (
  SELECT DISTINCT e.sinistro_id, e.evento_id, e.dt_evento, CAST(e.dt_evento AS DATE) AS data_evento
  FROM claim_event e
  WHERE e.evento_bb_id = 1140
    AND e.evento_id = (SELECT max(x.evento_id) FROM claim_event x WHERE x.sinistro_id = e.sinistro_id AND x.evento_bb_id = 1140)
    AND NOT EXISTS (SELECT 1 FROM claim_event y WHERE y.sinistro_id = e.sinistro_id
                    AND y.evento_bb_id IN (1100, 1190) AND y.evento_id > e.evento_id)),
r AS (SELECT sinistro_id, max(dt_pedido_vistoria) AS r FROM claim_inspection GROUP BY sinistro_id),
pend AS (SELECT DISTINCT r.sinistro_id, r.r FROM r JOIN claim_inspection i
         ON i.sinistro_id = r.sinistro_id AND i.dt_pedido_vistoria = r.r AND i.dt_parecer_vistoria IS NULL),
wside AS (
  SELECT pend.sinistro_id, max(eff.data_efetivacao) AS d FROM pend JOIN eff ON eff.sinistro_id = pend.sinistro_id
   WHERE pend.r <= CAST(eff.data_efetivacao AS TIMESTAMP) GROUP BY pend.sinistro_id
  UNION ALL
  SELECT pend.sinistro_id, den.data_evento FROM pend JOIN den ON den.sinistro_id = pend.sinistro_id
   WHERE pend.r <= den.dt_evento),
waived AS (SELECT sinistro_id, max(d) AS data_evento FROM wside GROUP BY sinistro_id)
SELECT sinistro_id, data_evento FROM waived
