-- Closed claims: later of (effective payments: last day, count) and (standing denial: day, 1).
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
closed AS (
  SELECT sinistro_id, arg_max(d, struct_pack(d := d, q := q)) AS data_evento,
         arg_max(q, struct_pack(d := d, q := q)) AS quantidade FROM (
    SELECT e.sinistro_id, max(e.data_efetivacao) AS d, count(*) AS q FROM eff e
      JOIN claim c ON c.sinistro_id = e.sinistro_id WHERE c.situacao = '2' GROUP BY e.sinistro_id
    UNION ALL
    SELECT den.sinistro_id, den.data_evento, 1 FROM den JOIN claim c ON c.sinistro_id = den.sinistro_id
      WHERE c.situacao = '2') x GROUP BY sinistro_id)
SELECT sinistro_id, data_evento, CAST(quantidade AS BIGINT) AS quantidade FROM closed
