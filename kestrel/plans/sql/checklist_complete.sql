-- Per claim with checklist items: complete when none is pending, and the pending count.
WITH lines AS (SELECT DISTINCT evento_id, seq_detalhe, descricao FROM event_line WHERE descricao IS NOT NULL),
req AS (SELECT DISTINCT evento_id, sinistro_id FROM claim_event WHERE evento_bb_id = 1130),
texts AS (SELECT req.evento_id, req.sinistro_id, string_agg(' ' || lines.descricao, '' ORDER BY lines.seq_detalhe) AS texto
          FROM req JOIN lines ON lines.evento_id = req.evento_id GROUP BY req.evento_id, req.sinistro_id),
items AS (
  SELECT t.sinistro_id, CAST(row_number() OVER (PARTITION BY t.sinistro_id ORDER BY t.evento_id) - 1 AS INTEGER) AS indice,
         t.evento_id, CAST(1189 AS BIGINT) AS tp_documento_id, t.texto AS descricao,
         CASE WHEN EXISTS (SELECT 1 FROM claim_event f WHERE f.sinistro_id = t.sinistro_id
                           AND f.evento_bb_id IN (1110, 1201) AND f.evento_id > t.evento_id) THEN 4 ELSE 1 END AS status
  FROM texts t)
SELECT sinistro_id, count(*) FILTER (WHERE status = 1) = 0 AS complete,
       CAST(count(*) FILTER (WHERE status = 1) AS BIGINT) AS pending
FROM items GROUP BY sinistro_id
