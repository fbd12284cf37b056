-- Latest reopening day: last re-analysis by sequence, or latest notice day with two or more notices.
WITH e AS (SELECT DISTINCT evento_id, sinistro_id, evento_bb_id, CAST(dt_evento AS DATE) AS d FROM claim_event),
a AS (SELECT sinistro_id, d FROM e WHERE evento_bb_id = 1190
        AND evento_id = (SELECT max(evento_id) FROM e x WHERE x.sinistro_id = e.sinistro_id AND x.evento_bb_id = 1190)),
b AS (SELECT sinistro_id, max(d) AS d FROM e WHERE evento_bb_id = 1100
        GROUP BY sinistro_id HAVING count(DISTINCT evento_id) >= 2),
u AS (SELECT * FROM a UNION ALL SELECT * FROM b)
SELECT sinistro_id, max(d) AS data_evento FROM u GROUP BY sinistro_id
