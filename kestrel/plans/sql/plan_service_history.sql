-- The plan-service change log as periods; a delete ends a period without starting one.
WITH versions AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY plano_assistencia_id, servico_id, dt_inicio_vigencia, data_exportacao
        ORDER BY categoria_servico_id DESC NULLS LAST, prioritario DESC NULLS LAST, limite_monetario DESC NULLS LAST,
                 limite_quantidade DESC NULLS LAST, quantidade_servico DESC NULLS LAST, tipo_limite_franquia DESC NULLS LAST,
                 ordem DESC NULLS LAST, dias_acionamento DESC NULLS LAST, usuario DESC NULLS LAST, op DESC NULLS LAST) AS n
    FROM plan_service) WHERE n = 1),
periods AS (
    SELECT *, lead(data_exportacao) OVER (PARTITION BY plano_assistencia_id, servico_id, dt_inicio_vigencia ORDER BY data_exportacao) AS ate FROM versions)
SELECT plano_assistencia_id, servico_id, dt_inicio_vigencia, data_exportacao AS desde, ate, categoria_servico_id, limite_monetario,
       limite_quantidade, tipo_limite_franquia, dias_acionamento
FROM periods WHERE op IS DISTINCT FROM 'D'
