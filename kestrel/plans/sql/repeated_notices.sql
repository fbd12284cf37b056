-- Claims with more than one distinct notice event.
SELECT sinistro_id, count(DISTINCT evento_id) AS notices
FROM claim_event WHERE evento_bb_id = 1100
GROUP BY sinistro_id HAVING count(DISTINCT evento_id) > 1
