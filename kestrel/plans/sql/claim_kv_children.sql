-- History and coverage child hashes of in-scope claims and the indexed list fields on each claim hash.
WITH k AS (SELECT c.*, cl.sinistro_id, cl.nr_ptc_aviso, cl.evento_sinistro_id, cl.dt_aviso_sinistro,
                  cl.dt_ocorrencia_sinistro, cl.situacao AS claim_status, cl.solicitante_id
           FROM claim cl JOIN contract c ON c.proposta_id = cl.proposta_id
           WHERE c.situacao = 'i' AND c.dt_inicio_vigencia <= TIMESTAMP '2023-01-01 00:00:00'),
b AS (
  SELECT k.*, 'VIDA' AS categoria FROM k
  WHERE tipo = 'A' AND produto_id IN (1217, 1218, 1235, 1236, 1237) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, k.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id = 314),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id = 314)
                      THEN k.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k.*, 'RURAL' FROM k
  WHERE tipo = 'A' AND produto_id IN (1152, 1204) AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k.*, 'VIDA' FROM k
  WHERE tipo = 'E' AND produto_id IN (721, 1174, 1177, 1179, 1180, 1181, 1182, 1196) AND evento_sinistro_id IN (103, 298, 428)
    AND dt_fim_vigencia IS NOT NULL
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, k.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id IN (314, 250)),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id IN (314, 250))
                      THEN k.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k.*, 'RURAL' FROM k
  WHERE tipo = 'E' AND produto_id = 155 AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k.*, 'VIDA' FROM k
  WHERE tipo = 'E' AND produto_id IN (121, 135, 136, 716) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(a.dt_pedido_endosso) FROM amendment a WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id = 202),
                 k.dt_inicio_vigencia) + INTERVAL 1 YEAR + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'),
scope AS (SELECT sinistro_id, proposta_id, produto_id, categoria, nr_ptc_aviso, evento_sinistro_id, dt_aviso_sinistro,
       dt_ocorrencia_sinistro, claim_status AS situacao, solicitante_id
FROM b),
ev AS (SELECT DISTINCT evento_id, sinistro_id, evento_bb_id, dt_evento FROM claim_event
       WHERE sinistro_id IN (SELECT sinistro_id FROM scope)),
names(evento_bb_id, nome_evento) AS (VALUES
  (1100, 'Aviso de sinistro'), (1110, 'Documentos recebidos'), (1130, 'Solicitação de documentos'),
  (1140, 'Indeferimento'), (1152, 'Pagamento'), (1154, 'Estorno de recibo'), (1156, 'Estorno de recibo'),
  (1190, 'Reanálise'), (1201, 'Solicitação atendida')),
h AS (SELECT ev.sinistro_id, row_number() OVER (PARTITION BY ev.sinistro_id ORDER BY ev.evento_id) - 1 AS indice,
             ev.evento_id, ev.evento_bb_id, coalesce(names.nome_evento, 'Andamento do processo') AS nome_evento, ev.dt_evento
      FROM ev LEFT JOIN names ON names.evento_bb_id = ev.evento_bb_id),
c AS (SELECT *, 'claim:' || CAST(sinistro_id AS VARCHAR) || ':historico:' || CAST(indice AS VARCHAR) AS ck FROM h),
o AS (SELECT 'claim:' || CAST(sinistro_id AS VARCHAR) AS pk, tp_cobertura_id, val_estimativa,
             CAST(row_number() OVER (PARTITION BY sinistro_id ORDER BY tp_cobertura_id NULLS FIRST, val_estimativa NULLS FIRST) - 1 AS VARCHAR) AS i
      FROM claim_child WHERE fonte = 'coverage' AND dt_fim_vigencia IS NULL AND sinistro_id IN (SELECT sinistro_id FROM scope))
SELECT ck AS kv_key, 'evento_id' AS field, CAST(evento_id AS VARCHAR) AS value FROM c
UNION ALL SELECT ck, 'evento_bb_id', CAST(evento_bb_id AS VARCHAR) FROM c
UNION ALL SELECT ck, 'nome_evento', nome_evento FROM c
UNION ALL SELECT ck, 'dt_evento', strftime(dt_evento, '%Y-%m-%d %H:%M:%S') FROM c
UNION ALL SELECT 'claim:' || CAST(sinistro_id AS VARCHAR), 'historico.[' || CAST(indice AS VARCHAR) || ']', ck FROM c
UNION ALL SELECT pk || ':coberturas:' || i, 'tp_cobertura_id', CAST(tp_cobertura_id AS VARCHAR) FROM o WHERE tp_cobertura_id IS NOT NULL
UNION ALL SELECT pk || ':coberturas:' || i, 'val_estimativa', CAST(val_estimativa AS VARCHAR) FROM o WHERE val_estimativa IS NOT NULL
UNION ALL SELECT pk, 'coberturas.[' || i || ']', pk || ':coberturas:' || i FROM o
