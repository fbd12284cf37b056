-- Mutations that bring the claim hashes and index sets of the 2022-10-01 run up to date at 2023-01-01.
WITH k_o AS (SELECT c.*, cl.sinistro_id, cl.nr_ptc_aviso, cl.evento_sinistro_id, cl.dt_aviso_sinistro,
                  cl.dt_ocorrencia_sinistro, cl.situacao AS claim_status, cl.solicitante_id
           FROM claim cl JOIN contract c ON c.proposta_id = cl.proposta_id
           WHERE c.situacao = 'i' AND c.dt_inicio_vigencia <= TIMESTAMP '2022-10-01 00:00:00'),
b_o AS (
  SELECT k_o.*, 'VIDA' AS categoria FROM k_o
  WHERE tipo = 'A' AND produto_id IN (1217, 1218, 1235, 1236, 1237) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, k_o.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = k_o.proposta_id AND a.tp_endosso_id = 314),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = k_o.proposta_id AND a.tp_endosso_id = 314)
                      THEN k_o.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2022-10-01 00:00:00'
  UNION ALL
  SELECT k_o.*, 'RURAL' FROM k_o
  WHERE tipo = 'A' AND produto_id IN (1152, 1204) AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2022-10-01 00:00:00'
  UNION ALL
  SELECT k_o.*, 'VIDA' FROM k_o
  WHERE tipo = 'E' AND produto_id IN (721, 1174, 1177, 1179, 1180, 1181, 1182, 1196) AND evento_sinistro_id IN (103, 298, 428)
    AND dt_fim_vigencia IS NOT NULL
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, k_o.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = k_o.proposta_id AND a.tp_endosso_id IN (314, 250)),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = k_o.proposta_id AND a.tp_endosso_id IN (314, 250))
                      THEN k_o.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2022-10-01 00:00:00'
  UNION ALL
  SELECT k_o.*, 'RURAL' FROM k_o
  WHERE tipo = 'E' AND produto_id = 155 AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2022-10-01 00:00:00'
  UNION ALL
  SELECT k_o.*, 'VIDA' FROM k_o
  WHERE tipo = 'E' AND produto_id IN (121, 135, 136, 716) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(a.dt_pedido_endosso) FROM amendment a WHERE a.proposta_id = k_o.proposta_id AND a.tp_endosso_id = 202),
                 k_o.dt_inicio_vigencia) + INTERVAL 1 YEAR + INTERVAL 1 DAY > TIMESTAMP '2022-10-01 00:00:00'),
scope_o AS (SELECT sinistro_id, proposta_id, produto_id, categoria, nr_ptc_aviso, evento_sinistro_id, dt_aviso_sinistro,
       dt_ocorrencia_sinistro, claim_status AS situacao, solicitante_id
FROM b_o),
f_o AS (
  SELECT sinistro_id, 'proposta_id' AS field, CAST(proposta_id AS VARCHAR) AS value FROM scope_o
  UNION ALL SELECT sinistro_id, 'produto_id', CAST(produto_id AS VARCHAR) FROM scope_o
  UNION ALL SELECT sinistro_id, 'categoria', categoria FROM scope_o
  UNION ALL SELECT sinistro_id, 'nr_ptc_aviso', nr_ptc_aviso FROM scope_o
  UNION ALL SELECT sinistro_id, 'evento_sinistro_id', CAST(evento_sinistro_id AS VARCHAR) FROM scope_o
  UNION ALL SELECT sinistro_id, 'dt_aviso_sinistro', strftime(dt_aviso_sinistro, '%Y-%m-%d %H:%M:%S') FROM scope_o
  UNION ALL SELECT sinistro_id, 'dt_ocorrencia_sinistro', strftime(dt_ocorrencia_sinistro, '%Y-%m-%d %H:%M:%S') FROM scope_o
  UNION ALL SELECT sinistro_id, 'situacao', situacao FROM scope_o
  UNION ALL SELECT sinistro_id, 'solicitante_id', CAST(solicitante_id AS VARCHAR) FROM scope_o
  UNION ALL SELECT sinistro_id, 'requester', 'requester:' || CAST(solicitante_id AS VARCHAR) FROM scope_o),
h_o AS (SELECT 'claim:' || CAST(sinistro_id AS VARCHAR) AS kv_key, field, value FROM f_o WHERE value IS NOT NULL),
s_o AS (
  SELECT 'claim:all' AS kv_key, CAST(sinistro_id AS VARCHAR) AS member FROM scope_o
  UNION
  SELECT 'claim:protocol:' || nr_ptc_aviso, CAST(sinistro_id AS VARCHAR) FROM scope_o
   WHERE nr_ptc_aviso IS NOT NULL AND regexp_matches(nr_ptc_aviso, '\S')),
i_o AS (SELECT kv_key, member FROM s_o UNION SELECT 'claim:' || member || ':idx', kv_key FROM s_o),
k_n AS (SELECT c.*, cl.sinistro_id, cl.nr_ptc_aviso, cl.evento_sinistro_id, cl.dt_aviso_sinistro,
                  cl.dt_ocorrencia_sinistro, cl.situacao AS claim_status, cl.solicitante_id
           FROM claim cl JOIN contract c ON c.proposta_id = cl.proposta_id
           WHERE c.situacao = 'i' AND c.dt_inicio_vigencia <= TIMESTAMP '2023-01-01 00:00:00'),
b_n AS (
  SELECT k_n.*, 'VIDA' AS categoria FROM k_n
  WHERE tipo = 'A' AND produto_id IN (1217, 1218, 1235, 1236, 1237) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, k_n.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = k_n.proposta_id AND a.tp_endosso_id = 314),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = k_n.proposta_id AND a.tp_endosso_id = 314)
                      THEN k_n.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k_n.*, 'RURAL' FROM k_n
  WHERE tipo = 'A' AND produto_id IN (1152, 1204) AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k_n.*, 'VIDA' FROM k_n
  WHERE tipo = 'E' AND produto_id IN (721, 1174, 1177, 1179, 1180, 1181, 1182, 1196) AND evento_sinistro_id IN (103, 298, 428)
    AND dt_fim_vigencia IS NOT NULL
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, k_n.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = k_n.proposta_id AND a.tp_endosso_id IN (314, 250)),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = k_n.proposta_id AND a.tp_endosso_id IN (314, 250))
                      THEN k_n.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k_n.*, 'RURAL' FROM k_n
  WHERE tipo = 'E' AND produto_id = 155 AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT k_n.*, 'VIDA' FROM k_n
  WHERE tipo = 'E' AND produto_id IN (121, 135, 136, 716) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(a.dt_pedido_endosso) FROM amendment a WHERE a.proposta_id = k_n.proposta_id AND a.tp_endosso_id = 202),
                 k_n.dt_inicio_vigencia) + INTERVAL 1 YEAR + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'),
scope_n AS (SELECT sinistro_id, proposta_id, produto_id, categoria, nr_ptc_aviso, evento_sinistro_id, dt_aviso_sinistro,
       dt_ocorrencia_sinistro, claim_status AS situacao, solicitante_id
FROM b_n),
f_n AS (
  SELECT sinistro_id, 'proposta_id' AS field, CAST(proposta_id AS VARCHAR) AS value FROM scope_n
  UNION ALL SELECT sinistro_id, 'produto_id', CAST(produto_id AS VARCHAR) FROM scope_n
  UNION ALL SELECT sinistro_id, 'categoria', categoria FROM scope_n
  UNION ALL SELECT sinistro_id, 'nr_ptc_aviso', nr_ptc_aviso FROM scope_n
  UNION ALL SELECT sinistro_id, 'evento_sinistro_id', CAST(evento_sinistro_id AS VARCHAR) FROM scope_n
  UNION ALL SELECT sinistro_id, 'dt_aviso_sinistro', strftime(dt_aviso_sinistro, '%Y-%m-%d %H:%M:%S') FROM scope_n
  UNION ALL SELECT sinistro_id, 'dt_ocorrencia_sinistro', strftime(dt_ocorrencia_sinistro, '%Y-%m-%d %H:%M:%S') FROM scope_n
  UNION ALL SELECT sinistro_id, 'situacao', situacao FROM scope_n
  UNION ALL SELECT sinistro_id, 'solicitante_id', CAST(solicitante_id AS VARCHAR) FROM scope_n
  UNION ALL SELECT sinistro_id, 'requester', 'requester:' || CAST(solicitante_id AS VARCHAR) FROM scope_n),
h_n AS (SELECT 'claim:' || CAST(sinistro_id AS VARCHAR) AS kv_key, field, value FROM f_n WHERE value IS NOT NULL),
s_n AS (
  SELECT 'claim:all' AS kv_key, CAST(sinistro_id AS VARCHAR) AS member FROM scope_n
  UNION
  SELECT 'claim:protocol:' || nr_ptc_aviso, CAST(sinistro_id AS VARCHAR) FROM scope_n
   WHERE nr_ptc_aviso IS NOT NULL AND regexp_matches(nr_ptc_aviso, '\S')),
i_n AS (SELECT kv_key, member FROM s_n UNION SELECT 'claim:' || member || ':idx', kv_key FROM s_n)
SELECT coalesce(n.kv_key, o.kv_key) AS kv_key,
       CASE WHEN n.value IS NULL THEN 'HDEL' ELSE 'HSET' END AS op,
       coalesce(n.field, o.field) AS field, n.value AS value, CAST(0 AS BIGINT) AS seq
FROM h_o o FULL OUTER JOIN h_n n ON o.kv_key = n.kv_key AND o.field = n.field
WHERE o.value IS NULL OR n.value IS NULL OR o.value <> n.value
UNION ALL
SELECT kv_key, 'SADD', NULL, member, CAST(1 AS BIGINT) FROM (SELECT kv_key, member FROM i_n EXCEPT SELECT kv_key, member FROM i_o)
UNION ALL
SELECT kv_key, 'SREM', NULL, member, CAST(1 AS BIGINT) FROM (SELECT kv_key, member FROM i_o EXCEPT SELECT kv_key, member FROM i_n)
