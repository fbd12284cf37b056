-- Claims notified, paid, denied and closed per category and month, and the median days to closure.
SELECT m.categoria, CAST(date_trunc('month', c.dt_aviso_sinistro) AS DATE) AS mes, count(*) AS avisados, count(m.first_paid) AS pagos,
       count(m.denied) AS indeferidos, count(m.closed) AS encerrados,
       median(date_diff('day', CAST(c.dt_aviso_sinistro AS DATE), CAST(m.closed AS DATE))) AS mediana_dias
FROM ({claim_milestones}) m JOIN claim c USING (sinistro_id)
GROUP BY GROUPING SETS ((m.categoria, mes), (m.categoria))
