-- Sum of effective indemnity payments per claim (null correction adds nothing), 0 when none.
SELECT cl.sinistro_id,
       CAST(coalesce((SELECT sum(p.val_acerto + p.val_correcao) FROM claim_payment p
                      WHERE p.sinistro_id = cl.sinistro_id AND p.situacao_op = 'a' AND p.item_val_estimativa = 1), 0)
            AS DECIMAL(18,2)) AS valor_pago
FROM claim cl
