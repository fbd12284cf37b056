-- Checklist stored at the 2022-10-01 export bound merged with the one built from all events.
WITH lines AS (SELECT DISTINCT evento_id, seq_detalhe, descricao FROM event_line WHERE descricao IS NOT NULL),
req AS (SELECT DISTINCT evento_id, sinistro_id FROM claim_event WHERE evento_bb_id = 1130),
texts AS (SELECT req.evento_id, req.sinistro_id, string_agg(' ' || lines.descricao, '' ORDER BY lines.seq_detalhe) AS texto
          FROM req JOIN lines ON lines.evento_id = req.evento_id GROUP BY req.evento_id, req.sinistro_id),
items AS (
  SELECT t.sinistro_id, CAST(row_number() OVER (PARTITION BY t.sinistro_id ORDER BY t.evento_id) - 1 AS INTEGER) AS indice,
         t.evento_id, CAST(1189 AS BIGINT) AS tp_documento_id, t.texto AS descricao,
         CASE WHEN EXISTS (SELECT 1 FROM claim_event f WHERE f.sinistro_id = t.sinistro_id
                           AND f.evento_bb_id IN (1110, 1201) AND f.evento_id > t.evento_id) THEN 4 ELSE 1 END AS status
  FROM texts t),
ev_old AS (SELECT * FROM claim_event WHERE data_exportacao <= TIMESTAMP '2022-10-01 00:00:00'),
lines_old AS (SELECT DISTINCT evento_id, seq_detalhe, descricao FROM event_line WHERE descricao IS NOT NULL),
req_old AS (SELECT DISTINCT evento_id, sinistro_id FROM ev_old WHERE evento_bb_id = 1130),
texts_old AS (SELECT req_old.evento_id, req_old.sinistro_id, string_agg(' ' || lines_old.descricao, '' ORDER BY lines_old.seq_detalhe) AS texto
          FROM req_old JOIN lines_old ON lines_old.evento_id = req_old.evento_id GROUP BY req_old.evento_id, req_old.sinistro_id),
old_items AS (
  SELECT t.sinistro_id, CAST(row_number() OVER (PARTITION BY t.sinistro_id ORDER BY t.evento_id) - 1 AS INTEGER) AS indice,
         t.evento_id, CAST(1189 AS BIGINT) AS tp_documento_id, t.texto AS descricao,
         CASE WHEN EXISTS (SELECT 1 FROM ev_old f WHERE f.sinistro_id = t.sinistro_id
                           AND f.evento_bb_id IN (1110, 1201) AND f.evento_id > t.evento_id) THEN 4 ELSE 1 END AS status
  FROM texts_old t),
j AS (SELECT coalesce(n.sinistro_id, o.sinistro_id) AS sinistro_id, coalesce(n.indice, o.indice) AS indice,
             coalesce(n.evento_id, o.evento_id) AS evento_id, coalesce(n.tp_documento_id, o.tp_documento_id) AS tp_documento_id,
             coalesce(n.descricao, o.descricao) AS descricao,
             CASE WHEN o.status = 4 THEN 4 ELSE coalesce(n.status, o.status) END AS status,
             CASE WHEN o.status IS NULL THEN 'novo' WHEN n.status IS NULL THEN 'armazenado' ELSE 'ambos' END AS origem
      FROM items n FULL OUTER JOIN old_items o ON n.sinistro_id = o.sinistro_id AND n.indice = o.indice)
SELECT * FROM j
