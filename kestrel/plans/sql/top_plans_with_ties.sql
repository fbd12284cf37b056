-- Plans whose distinct current service count equals the global maximum.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY plano_assistencia_id, servico_id, dt_inicio_vigencia
        ORDER BY data_exportacao DESC, categoria_servico_id DESC NULLS LAST, prioritario DESC NULLS LAST,
                 limite_monetario DESC NULLS LAST, limite_quantidade DESC NULLS LAST,
                 quantidade_servico DESC NULLS LAST, tipo_limite_franquia DESC NULLS LAST,
                 ordem DESC NULLS LAST, dias_acionamento DESC NULLS LAST, usuario DESC NULLS LAST,
                 op DESC NULLS LAST) AS rn
    FROM plan_service) t WHERE rn = 1),
c AS (SELECT plano_assistencia_id, count(DISTINCT servico_id) AS services FROM cur GROUP BY 1)
SELECT plano_assistencia_id, services FROM c WHERE services = (SELECT max(services) FROM c)
