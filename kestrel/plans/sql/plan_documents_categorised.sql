-- Plan documents with services grouped by category; services matched to the plan on id and start date.
WITH a AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resposta_id ORDER BY data_exportacao DESC, pergunta_id DESC NULLS LAST,
        tp_resposta_id DESC NULLS LAST, resposta DESC NULLS LAST, proxima_pergunta DESC NULLS LAST, ordem DESC NULLS LAST,
        razao DESC NULLS LAST, campo_referencia DESC NULLS LAST, dados_fonte_externa DESC NULLS LAST, op DESC NULLS LAST) AS rn
    FROM answer) t WHERE rn = 1),
q AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pergunta_id ORDER BY data_exportacao DESC, servico_id DESC NULLS LAST,
        tp_pergunta_id DESC NULLS LAST, pergunta DESC NULLS LAST, preparacao DESC NULLS LAST,
        multiplas_respostas DESC NULLS LAST, razao DESC NULLS LAST, op DESC NULLS LAST) AS rn
    FROM question) t WHERE rn = 1),
s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY servico_id ORDER BY data_exportacao DESC, txt_servico DESC NULLS LAST,
        codigo_ama DESC NULLS LAST, descricao DESC NULLS LAST, op DESC NULLS LAST) AS rn
    FROM service) t WHERE rn = 1),
ps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY plano_assistencia_id, servico_id, dt_inicio_vigencia
        ORDER BY data_exportacao DESC, categoria_servico_id DESC NULLS LAST, prioritario DESC NULLS LAST,
                 limite_monetario DESC NULLS LAST, limite_quantidade DESC NULLS LAST,
                 quantidade_servico DESC NULLS LAST, tipo_limite_franquia DESC NULLS LAST,
                 ordem DESC NULLS LAST, dias_acionamento DESC NULLS LAST, usuario DESC NULLS LAST,
                 op DESC NULLS LAST) AS rn
    FROM plan_service) t WHERE rn = 1),
pv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY plano_assistencia_id, dt_inicio_vigencia
        ORDER BY data_exportacao DESC, nome_plano DESC NULLS LAST, num_contrato DESC NULLS LAST,
                 plano_referencia DESC NULLS LAST, usuario DESC NULLS LAST, op DESC NULLS LAST) AS rn
    FROM plan) t WHERE rn = 1),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY plano_assistencia_id ORDER BY dt_inicio_vigencia DESC) AS rn FROM pv) t
  WHERE rn = 1),
n AS (SELECT DISTINCT fonte, codigo, nome FROM code_name),
x AS (
  SELECT plano_assistencia_id, servico_id, list(coalesce(descricao, '') ORDER BY item_id) AS itens FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY data_exportacao DESC, plano_assistencia_id DESC, servico_id DESC,
        dt_inicio_vigencia DESC, descricao DESC NULLS LAST, op DESC NULLS LAST) AS rn
    FROM plan_exclusion) t WHERE rn = 1
  GROUP BY plano_assistencia_id, servico_id),
al AS (
  SELECT pergunta_id, list({'respostaId': resposta_id, 'descricaoResposta': coalesce(resposta, ''),
                            'proximaPerguntaId': proxima_pergunta, 'ordemResposta': coalesce(ordem, 0),
                            'razaoResposta': coalesce(razao, ''), 'tipoResposta': coalesce(ty.nome, ''),
                            'campoReferencia': campo_referencia,
                            'dadosFonteExterna': coalesce(dados_fonte_externa = 'S', false)}
                           ORDER BY ordem NULLS FIRST, resposta_id NULLS FIRST) AS respostas
  FROM a LEFT JOIN n ty ON ty.fonte = 'answer_type' AND ty.codigo = a.tp_resposta_id GROUP BY pergunta_id),
ql AS (
  SELECT q.servico_id, list({'perguntaId': q.pergunta_id, 'descricaoPergunta': coalesce(q.pergunta, ''),
                             'perguntaPreparacao': coalesce(q.preparacao = 'S', false),
                             'multiplasRespostas': coalesce(q.multiplas_respostas = 'S', false),
                             'razaoPergunta': q.razao, 'tipoPergunta': coalesce(qt.nome, ''), 'respostas': al.respostas}
                            ORDER BY q.pergunta_id NULLS FIRST) AS questionario
  FROM q LEFT JOIN al ON al.pergunta_id = q.pergunta_id
       LEFT JOIN n qt ON qt.fonte = 'question_type' AND qt.codigo = q.tp_pergunta_id GROUP BY q.servico_id),
sc AS (
  SELECT ps.plano_assistencia_id, ps.dt_inicio_vigencia, ps.categoria_servico_id,
         list({'servicoId': ps.servico_id, 'codigoParceiro': coalesce(s.codigo_ama, ''),
               'nomeServico': coalesce(s.txt_servico, ''), 'descricaoServico': coalesce(s.descricao, ''),
               'franquiaValorMonetario': coalesce(CAST(ps.limite_monetario AS DOUBLE), 0.0),
               'franquiaQuantidade': coalesce(ps.limite_quantidade, 0),
               'limiteAcionamentos': coalesce(ps.quantidade_servico, 0),
               'tipoFranquiaServico': coalesce(ps.tipo_limite_franquia, 'S'),
               'prioritario': coalesce(ps.prioritario = 'S', false), 'ordem': coalesce(ps.ordem, 100),
               'diasAcionamento': coalesce(ps.dias_acionamento, 0), 'itensNaoInclusos': x.itens,
               'questionario': ql.questionario}
              ORDER BY coalesce(ps.ordem, 100), ps.servico_id NULLS FIRST, ps.dt_inicio_vigencia NULLS FIRST) AS servicos
  FROM ps JOIN s ON s.servico_id = ps.servico_id LEFT JOIN ql ON ql.servico_id = ps.servico_id
       LEFT JOIN x ON x.plano_assistencia_id = ps.plano_assistencia_id AND x.servico_id = ps.servico_id
  GROUP BY ps.plano_assistencia_id, ps.dt_inicio_vigencia, ps.categoria_servico_id),
cl AS (
  SELECT plano_assistencia_id, dt_inicio_vigencia,
         list({'nome': n.nome, 'servicos': servicos} ORDER BY categoria_servico_id) AS categorias
  FROM sc JOIN n ON n.fonte = 'service_category' AND n.codigo = sc.categoria_servico_id GROUP BY plano_assistencia_id, dt_inicio_vigencia)
SELECT p.plano_assistencia_id AS planoId, coalesce(p.nome_plano, '') AS nome,
       coalesce(TRY_CAST(p.num_contrato AS BIGINT), 0) AS numeroContrato,
       coalesce(p.plano_referencia = 'S', false) AS planoReferencia,
       cl.categorias, NULL AS servicos
FROM p JOIN cl ON cl.plano_assistencia_id = p.plano_assistencia_id AND cl.dt_inicio_vigencia = p.dt_inicio_vigencia
