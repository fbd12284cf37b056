-- Newest version of each plan-service key; ties by the remaining columns, greatest first, nulls last.
SELECT plano_assistencia_id, servico_id, dt_inicio_vigencia, categoria_servico_id, prioritario,
       limite_monetario, limite_quantidade, quantidade_servico, tipo_limite_franquia, ordem,
       dias_acionamento, usuario, data_exportacao, op
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY plano_assistencia_id, servico_id, dt_inicio_vigencia
      ORDER BY data_exportacao DESC, categoria_servico_id DESC NULLS LAST, prioritario DESC NULLS LAST,
               limite_monetario DESC NULLS LAST, limite_quantidade DESC NULLS LAST,
               quantidade_servico DESC NULLS LAST, tipo_limite_franquia DESC NULLS LAST,
               ordem DESC NULLS LAST, dias_acionamento DESC NULLS LAST, usuario DESC NULLS LAST,
               op DESC NULLS LAST) AS rn
  FROM plan_service) t
WHERE rn = 1
