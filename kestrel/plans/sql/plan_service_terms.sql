-- Terms of the services of plans loaded by the assistance load.
WITH plans AS (
    SELECT DISTINCT plano_assistencia_id FROM (
        SELECT *, row_number() OVER (PARTITION BY plano_assistencia_id, dt_inicio_vigencia
            ORDER BY data_exportacao DESC, nome_plano DESC NULLS LAST, num_contrato DESC NULLS LAST, plano_referencia DESC NULLS LAST,
                     usuario DESC NULLS LAST, op DESC NULLS LAST) AS n FROM plan)
    WHERE n = 1 AND usuario LIKE '%carga_abs%'),
services AS (
    SELECT servico_id, coalesce(txt_servico, '') AS servico
    FROM (SELECT *, row_number() OVER (PARTITION BY servico_id ORDER BY data_exportacao DESC, txt_servico DESC NULLS LAST) AS n FROM service)
    WHERE n = 1),
excluded AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY data_exportacao DESC, plano_assistencia_id DESC, servico_id DESC,
                                                dt_inicio_vigencia DESC, descricao DESC NULLS LAST, op DESC NULLS LAST) AS n FROM plan_exclusion)
    WHERE n = 1)
SELECT ps.plano_assistencia_id, ps.servico_id, ps.dt_inicio_vigencia, s.servico,
       (SELECT min(nome) FROM code_name c WHERE c.fonte = 'service_category' AND c.codigo = ps.categoria_servico_id) AS categoria,
       CAST(coalesce(ps.limite_monetario, 0) AS DECIMAL(18,2)) AS limite_monetario, coalesce(ps.limite_quantidade, 0) AS limite_quantidade,
       coalesce(ps.tipo_limite_franquia, 'S') AS tipo_limite_franquia, coalesce(ps.ordem, 100) AS ordem,
       (SELECT list(coalesce(e.descricao, '') ORDER BY e.item_id) FROM excluded e
        WHERE e.plano_assistencia_id = ps.plano_assistencia_id AND e.servico_id = ps.servico_id) AS itens_nao_inclusos
FROM ({latest_version}) ps JOIN plans USING (plano_assistencia_id) JOIN services s USING (servico_id)
