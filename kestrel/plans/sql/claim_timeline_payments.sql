-- Result-stage entries: one per effective payment, numbered from 1 by day, event and settlement.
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
                    AND s.evento_bb_id IN (1100, 1190) AND s.evento_id > pe.evento_id))
SELECT sinistro_id,
       CAST(row_number() OVER (PARTITION BY sinistro_id ORDER BY data_efetivacao, evento_id, acerto_id) AS INTEGER) AS indice,
       CAST(day(data_efetivacao) AS INTEGER) AS dia,
       ['JANEIRO','FEVEREIRO','MARÇO','ABRIL','MAIO','JUNHO','JULHO','AGOSTO','SETEMBRO','OUTUBRO','NOVEMBRO','DEZEMBRO'][month(data_efetivacao)] || '/' || CAST(year(data_efetivacao) AS VARCHAR) AS mes_ano,
       'R$' || replace(CAST(val_pago AS VARCHAR), '.', ',') AS valor_texto
FROM eff
