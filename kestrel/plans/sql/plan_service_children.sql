-- Each plan's current services, ordered by service id and start date.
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
SELECT plano_assistencia_id,
       list({'servico_id': servico_id, 'dt_inicio_vigencia': dt_inicio_vigencia,
             'categoria_servico_id': categoria_servico_id, 'ordem': ordem}
            ORDER BY servico_id, dt_inicio_vigencia) AS services
FROM cur GROUP BY plano_assistencia_id
