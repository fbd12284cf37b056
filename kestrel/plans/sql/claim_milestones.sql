-- One row per in-scope claim with every milestone (inspection milestones for rural claims only).
WITH k AS (SELECT c.*, cl.sinistro_id, cl.nr_ptc_aviso, cl.evento_sinistro_id, cl.dt_aviso_sinistro,
                  cl.dt_ocorrencia_sinistro, cl.situacao AS claim_status, cl.solicitante_id
           FROM claim cl JOIN contract c ON c.proposta_id = cl.proposta_id
           WHERE c.situacao = 'i' AND c.dt_inicio_vigencia <= TIMESTAMP '2023-01-01 00:00:00'),
b AS (
  SELECT k.*, 'VIDA' AS categoria FROM k
  WHERE tipo = 'A' AND produto_id IN (1217, 1218, 1235, 1236, 1237) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, k.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id = 314),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id = 314)
                      THEN k.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k.*, 'RURAL' FROM k
  WHERE tipo = 'A' AND produto_id IN (1152, 1204) AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k.*, 'VIDA' FROM k
  WHERE tipo = 'E' AND produto_id IN (721, 1174, 1177, 1179, 1180, 1181, 1182, 1196) AND evento_sinistro_id IN (103, 298, 428)
    AND dt_fim_vigencia IS NOT NULL
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, k.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id IN (314, 250)),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id IN (314, 250))
                      THEN k.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k.*, 'RURAL' FROM k
  WHERE tipo = 'E' AND produto_id = 155 AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k.*, 'VIDA' FROM k
  WHERE tipo = 'E' AND produto_id IN (121, 135, 136, 716) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(a.dt_pedido_endosso) FROM amendment a WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id = 202),
                 k.dt_inicio_vigencia) + INTERVAL 1 YEAR + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'),
scope AS (SELECT sinistro_id, proposta_id, produto_id, categoria, nr_ptc_aviso, evento_sinistro_id, dt_aviso_sinistro,
       dt_ocorrencia_sinistro, claim_status AS situacao, solicitante_id
FROM b),
pe AS (SELECT DISTINCT evento_id, sinistro_id, num_recibo FROM claim_event WHERE evento_bb_id = 1152),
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
waived AS (SELECT sinistro_id, max(d) AS data_evento FROM wside GROUP BY sinistro_id),
closed AS (
  SELECT sinistro_id, arg_max(d, struct_pack(d := d, q := q)) AS data_evento,
         arg_max(q, struct_pack(d := d, q := q)) AS quantidade FROM (
    SELECT e.sinistro_id, max(e.data_efetivacao) AS d, count(*) AS q FROM eff e
      JOIN claim c ON c.sinistro_id = e.sinistro_id WHERE c.situacao = '2' GROUP BY e.sinistro_id
    UNION ALL
    SELECT den.sinistro_id, den.data_evento, 1 FROM den JOIN claim c ON c.sinistro_id = den.sinistro_id
      WHERE c.situacao = '2') x GROUP BY sinistro_id),
ev AS (SELECT DISTINCT evento_id, sinistro_id, evento_bb_id, CAST(dt_evento AS DATE) AS d FROM claim_event),
ra AS (SELECT sinistro_id, d FROM ev WHERE evento_bb_id = 1190
        AND evento_id = (SELECT max(evento_id) FROM ev x WHERE x.sinistro_id = ev.sinistro_id AND x.evento_bb_id = 1190)),
rb AS (SELECT sinistro_id, max(d) AS d FROM ev WHERE evento_bb_id = 1100
        GROUP BY sinistro_id HAVING count(DISTINCT evento_id) >= 2),
reopened AS (SELECT sinistro_id, max(d) AS data_evento FROM (SELECT * FROM ra UNION ALL SELECT * FROM rb) u GROUP BY sinistro_id),
requested AS (SELECT r.sinistro_id, CAST(r.r AS DATE) AS data_evento FROM r
  WHERE NOT EXISTS (SELECT 1 FROM claim_event e WHERE e.sinistro_id = r.sinistro_id
                    AND e.evento_bb_id IN (1100, 1190) AND CAST(e.dt_evento AS DATE) > CAST(r.r AS DATE))),
kk AS (SELECT i.sinistro_id, r.r, max(i.dt_parecer_vistoria) AS rep
       FROM claim_inspection i JOIN r ON i.sinistro_id = r.sinistro_id AND i.dt_pedido_vistoria = r.r
       WHERE i.dt_parecer_vistoria IS NOT NULL GROUP BY i.sinistro_id, r.r),
completed AS (SELECT kk.sinistro_id, CAST(kk.rep AS DATE) AS data_evento FROM kk
  WHERE NOT EXISTS (SELECT 1 FROM claim_event e WHERE e.sinistro_id = kk.sinistro_id
                    AND e.evento_bb_id IN (1100, 1190) AND CAST(e.dt_evento AS DATE) > CAST(kk.r AS DATE))),
n AS (SELECT sinistro_id, min(evento_id) AS n FROM claim_event WHERE evento_bb_id = 1100 GROUP BY sinistro_id),
analysis AS (SELECT n.sinistro_id, min(CAST(e.dt_evento AS DATE)) AS data_evento
  FROM n JOIN claim_event e ON e.sinistro_id = n.sinistro_id AND e.evento_bb_id = 1110 AND e.evento_id > n.n
  WHERE NOT EXISTS (SELECT 1 FROM claim_event b WHERE b.sinistro_id = n.sinistro_id
                    AND b.evento_bb_id IN (1100, 1190, 1130) AND b.evento_id > n.n)
  GROUP BY n.sinistro_id),
pays AS (SELECT sinistro_id, min(data_efetivacao) AS first_paid, max(data_efetivacao) AS last_paid, count(*) AS payments
         FROM eff GROUP BY sinistro_id)
SELECT s.sinistro_id, s.categoria, reopened.data_evento AS reopened,
       CASE WHEN s.categoria = 'RURAL' THEN requested.data_evento END AS requested,
       CASE WHEN s.categoria = 'RURAL' THEN completed.data_evento END AS completed,
       CASE WHEN s.categoria = 'RURAL' THEN waived.data_evento END AS waived,
       analysis.data_evento AS in_analysis, den.data_evento AS denied,
       pays.first_paid, pays.last_paid, CAST(coalesce(pays.payments, 0) AS BIGINT) AS payments,
       closed.data_evento AS closed
FROM scope s
LEFT JOIN reopened ON reopened.sinistro_id = s.sinistro_id
LEFT JOIN requested ON requested.sinistro_id = s.sinistro_id
LEFT JOIN completed ON completed.sinistro_id = s.sinistro_id
LEFT JOIN waived ON waived.sinistro_id = s.sinistro_id
LEFT JOIN analysis ON analysis.sinistro_id = s.sinistro_id
LEFT JOIN den ON den.sinistro_id = s.sinistro_id
LEFT JOIN pays ON pays.sinistro_id = s.sinistro_id
LEFT JOIN closed ON closed.sinistro_id = s.sinistro_id
