-- One row: distinct categories of current plan-service rows, ascending (empty list when none).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY plano_assistencia_id, servico_id, dt_inicio_vigencia
        ORDER BY data_exportacao DESC, categoria_servico_id DESC NULLS LAST, prioritario DESC NULLS LAST,
                 limite_monetario DESC NULLS LAST, limite_quantidade DESC NULLS LAST,
                 quantidade_servico DESC NULLS LAST, tipo_limite_franquia DESC NULLS LAST,
                 ordem DESC NULLS LAST, dias_acionamento DESC NULLS LAST, usuario DESC NULLS LAST,
                 op DESC NULLS LAST) AS rn
    FROM plan_service) t WHERE rn = 1)
SELECT coalesce((SELECT list(DISTINCT categoria_servico_id ORDER BY categoria_servico_id)
                 FROM cur WHERE categoria_servico_id IS NOT NULL), []::BIGINT[]) AS categories
