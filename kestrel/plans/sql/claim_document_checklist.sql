-- Documents of the first notice of each in-scope claim, then those of its requirements, numbered together.
WITH scope AS ({claim_scope}),
first AS ({first_notice}),
names AS (SELECT DISTINCT codigo, fonte, nome FROM code_name),
items AS (
    SELECT DISTINCT f.sinistro_id, 'documento_tb' AS tabela, CAST(NULL AS INTEGER) AS seq_exigencia, d.documento_id, n.nome,
           EXISTS (SELECT 1 FROM claim_event e WHERE e.sinistro_id = f.sinistro_id AND e.evento_bb_id = 1110 AND e.evento_id > f.evento_id) AS done
    FROM first f JOIN claim_child d ON d.fonte = 'event_document' AND d.evento_id = f.evento_id
    LEFT JOIN names n ON n.fonte = 'document' AND n.codigo = d.documento_id
    WHERE d.documento_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT d.sinistro_id, 'tp_documento_tb', d.seq_exigencia, d.documento_id, n.nome,
           EXISTS (SELECT 1 FROM claim_child q WHERE q.fonte = 'requirement' AND q.sinistro_id = d.sinistro_id
                   AND q.seq_exigencia = d.seq_exigencia AND q.dt_atendida IS NOT NULL)
    FROM claim_child d JOIN names n ON n.fonte = 'document_type' AND n.codigo = d.documento_id
    WHERE d.fonte = 'requirement_document' AND NOT (d.seq_exigencia = 1 AND d.documento_id = 1076)
      AND EXISTS (SELECT 1 FROM claim_child q WHERE q.fonte = 'requirement' AND q.sinistro_id = d.sinistro_id AND q.seq_exigencia = d.seq_exigencia))
SELECT sinistro_id,
       CAST(row_number() OVER (PARTITION BY sinistro_id ORDER BY seq_exigencia NULLS FIRST, documento_id) - 1 AS INTEGER) AS indice,
       tabela, seq_exigencia, documento_id, coalesce(nome, ' ') AS nome, CASE WHEN done THEN 4 ELSE 1 END AS status
FROM items WHERE sinistro_id IN (SELECT sinistro_id FROM scope)
