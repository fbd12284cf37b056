-- Questions of every service with their current answers.
WITH questions AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pergunta_id ORDER BY data_exportacao DESC, servico_id DESC,
                tp_pergunta_id DESC NULLS LAST, pergunta DESC NULLS LAST, preparacao DESC NULLS LAST, multiplas_respostas DESC NULLS LAST, razao DESC NULLS LAST) AS n
                   FROM question) WHERE n = 1),
answers AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resposta_id ORDER BY data_exportacao DESC, pergunta_id DESC,
                tp_resposta_id DESC NULLS LAST, resposta DESC NULLS LAST, proxima_pergunta DESC NULLS LAST, ordem DESC NULLS LAST) AS n
                   FROM answer) WHERE n = 1)
SELECT q.servico_id, q.pergunta_id, coalesce(q.pergunta, '') AS pergunta, coalesce(q.razao, '') AS razao,
       coalesce((SELECT min(nome) FROM code_name c WHERE c.fonte = 'question_type' AND c.codigo = q.tp_pergunta_id), '') AS tipo_pergunta,
       coalesce(q.preparacao = 'S', false) AS preparacao, coalesce(q.multiplas_respostas = 'S', false) AS multiplas_respostas,
       (SELECT list({'resposta_id': a.resposta_id, 'resposta': coalesce(a.resposta, ''),
                     'tipo_resposta': coalesce(t.nome, ''), 'ordem': coalesce(a.ordem, 0), 'proxima_pergunta': coalesce(a.proxima_pergunta, 0)}
                    ORDER BY coalesce(a.ordem, 0), a.resposta_id)
        FROM answers a LEFT JOIN (SELECT DISTINCT codigo, nome FROM code_name WHERE fonte = 'answer_type') t ON t.codigo = a.tp_resposta_id
        WHERE a.pergunta_id = q.pergunta_id) AS respostas
FROM questions q WHERE q.servico_id IN (SELECT servico_id FROM service)
