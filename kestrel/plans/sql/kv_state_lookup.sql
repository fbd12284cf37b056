-- For each claim in scope at 2023-01-01: whether the run at 2022-10-01 stored its hash, and stored fields.
WITH k AS (SELECT c.*, cl.sinistro_id, cl.nr_ptc_aviso, cl.evento_sinistro_id, cl.dt_aviso_sinistro,
                  cl.dt_ocorrencia_sinistro, cl.situacao AS claim_status, cl.solicitante_id
           FROM claim cl JOIN contract c ON c.proposta_id = cl.proposta_id
           WHERE c.situacao = 'i' AND c.dt_inicio_vigencia <= TIMESTAMP '2022-10-01 00:00:00'),
b AS (
  SELECT k.*, 'VIDA' AS categoria FROM k
  WHERE tipo = 'A' AND produto_id IN (1217, 1218, 1235, 1236, 1237) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, k.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id = 314),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id = 314)
                      THEN k.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2022-10-01 00:00:00'
  UNION ALL
  SELECT k.*, 'RURAL' FROM k
  WHERE tipo = 'A' AND produto_id IN (1152, 1204) AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2022-10-01 00:00:00'
  UNION ALL
  SELECT k.*, 'VIDA' FROM k
  WHERE tipo = 'E' AND produto_id IN (721, 1174, 1177, 1179, 1180, 1181, 1182, 1196) AND evento_sinistro_id IN (103, 298, 428)
    AND dt_fim_vigencia IS NOT NULL
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, k.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id IN (314, 250)),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id IN (314, 250))
                      THEN k.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2022-10-01 00:00:00'
  UNION ALL
  SELECT k.*, 'RURAL' FROM k
  WHERE tipo = 'E' AND produto_id = 155 AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2022-10-01 00:00:00'
  UNION ALL
  SELECT k.*, 'VIDA' FROM k
  WHERE tipo = 'E' AND produto_id IN (121, 135, 136, 716) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(a.dt_pedido_endosso) FROM amendment a WHERE a.proposta_id = k.proposta_id AND a.tp_endosso_id = 202),
                 k.dt_inicio_vigencia) + INTERVAL 1 YEAR + INTERVAL 1 DAY > TIMESTAMP '2022-10-01 00:00:00'),
scope AS (SELECT sinistro_id, proposta_id, produto_id, categoria, nr_ptc_aviso, evento_sinistro_id, dt_aviso_sinistro,
       dt_ocorrencia_sinistro, claim_status AS situacao, solicitante_id
FROM b),
f AS (
  SELECT sinistro_id, 'proposta_id' AS field, CAST(proposta_id AS VARCHAR) AS value FROM scope
  UNION ALL SELECT sinistro_id, 'produto_id', CAST(produto_id AS VARCHAR) FROM scope
  UNION ALL SELECT sinistro_id, 'categoria', categoria FROM scope
  UNION ALL SELECT sinistro_id, 'nr_ptc_aviso', nr_ptc_aviso FROM scope
  UNION ALL SELECT sinistro_id, 'evento_sinistro_id', CAST(evento_sinistro_id AS VARCHAR) FROM scope
  UNION ALL SELECT sinistro_id, 'dt_aviso_sinistro', strftime(dt_aviso_sinistro, '%Y-%m-%d %H:%M:%S') FROM scope
  UNION ALL SELECT sinistro_id, 'dt_ocorrencia_sinistro', strftime(dt_ocorrencia_sinistro, '%Y-%m-%d %H:%M:%S') FROM scope
  UNION ALL SELECT sinistro_id, 'situacao', situacao FROM scope
  UNION ALL SELECT sinistro_id, 'solicitante_id', CAST(solicitante_id AS VARCHAR) FROM scope
  UNION ALL SELECT sinistro_id, 'requester', 'requester:' || CAST(solicitante_id AS VARCHAR) FROM scope),
stored AS (SELECT 'claim:' || CAST(sinistro_id AS VARCHAR) AS kv_key, field, value FROM f WHERE value IS NOT NULL),
kn AS (SELECT c.*, cl.sinistro_id, cl.nr_ptc_aviso, cl.evento_sinistro_id, cl.dt_aviso_sinistro,
                  cl.dt_ocorrencia_sinistro, cl.situacao AS claim_status, cl.solicitante_id
           FROM claim cl JOIN contract c ON c.proposta_id = cl.proposta_id
           WHERE c.situacao = 'i' AND c.dt_inicio_vigencia <= TIMESTAMP '2023-01-01 00:00:00'),
bn AS (
  SELECT kn.*, 'VIDA' AS categoria FROM kn
  WHERE tipo = 'A' AND produto_id IN (1217, 1218, 1235, 1236, 1237) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, kn.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = kn.proposta_id AND a.tp_endosso_id = 314),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = kn.proposta_id AND a.tp_endosso_id = 314)
                      THEN kn.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT kn.*, 'RURAL' FROM kn
  WHERE tipo = 'A' AND produto_id IN (1152, 1204) AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT kn.*, 'VIDA' FROM kn
  WHERE tipo = 'E' AND produto_id IN (721, 1174, 1177, 1179, 1180, 1181, 1182, 1196) AND evento_sinistro_id IN (103, 298, 428)
    AND dt_fim_vigencia IS NOT NULL
    AND coalesce((SELECT max(coalesce(a.dt_fim_vigencia_end, kn.dt_fim_vigencia)) FROM amendment a
                  WHERE a.proposta_id = kn.proposta_id AND a.tp_endosso_id IN (314, 250)),
                 CASE WHEN NOT EXISTS (SELECT 1 FROM amendment a WHERE a.proposta_id = kn.proposta_id AND a.tp_endosso_id IN (314, 250))
                      THEN kn.dt_fim_vigencia END) + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT kn.*, 'RURAL' FROM kn
  WHERE tipo = 'E' AND produto_id = 155 AND dt_fim_vigencia + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT kn.*, 'VIDA' FROM kn
  WHERE tipo = 'E' AND produto_id IN (121, 135, 136, 716) AND evento_sinistro_id IN (103, 298, 428)
    AND coalesce((SELECT max(a.dt_pedido_endosso) FROM amendment a WHERE a.proposta_id = kn.proposta_id AND a.tp_endosso_id = 202),
                 kn.dt_inicio_vigencia) + INTERVAL 1 YEAR + INTERVAL 1 DAY > TIMESTAMP '2023-01-01 00:00:00'),
scope_now AS (SELECT sinistro_id, proposta_id, produto_id, categoria, nr_ptc_aviso, evento_sinistro_id, dt_aviso_sinistro,
       dt_ocorrencia_sinistro, claim_status AS situacao, solicitante_id
FROM bn)
SELECT s.sinistro_id, count(st.kv_key) > 0 AS existe,
       max(CASE WHEN st.field = 'situacao' THEN st.value END) AS situacao,
       max(CASE WHEN st.field = 'nr_ptc_aviso' THEN st.value END) AS nr_ptc_aviso,
       max(CASE WHEN st.field = 'requester' THEN st.value END) AS requester
FROM scope_now s LEFT JOIN stored st ON st.kv_key = 'claim:' || CAST(s.sinistro_id AS VARCHAR)
GROUP BY s.sinistro_id
