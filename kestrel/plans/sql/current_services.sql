-- Service snapshot with deletes applied after choosing the newest version.
SELECT servico_id, txt_servico, codigo_ama, descricao, data_exportacao, op
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY servico_id
      ORDER BY data_exportacao DESC, txt_servico DESC NULLS LAST, codigo_ama DESC NULLS LAST,
               descricao DESC NULLS LAST, op DESC NULLS LAST) AS rn
  FROM service) t
WHERE rn = 1 AND (op IS NULL OR op <> 'D')
