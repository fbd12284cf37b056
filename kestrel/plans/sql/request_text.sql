-- Text of each document request: its non-null lines in sequence, each after one space.
WITH lines AS (SELECT DISTINCT evento_id, seq_detalhe, descricao FROM event_line WHERE descricao IS NOT NULL),
req AS (SELECT DISTINCT evento_id, sinistro_id FROM claim_event WHERE evento_bb_id = 1130),
texts AS (SELECT req.evento_id, req.sinistro_id, string_agg(' ' || lines.descricao, '' ORDER BY lines.seq_detalhe) AS texto
          FROM req JOIN lines ON lines.evento_id = req.evento_id GROUP BY req.evento_id, req.sinistro_id)
SELECT evento_id, sinistro_id, texto FROM texts
