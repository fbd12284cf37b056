-- Header of each in-scope claim with display defaults and a Portuguese month label.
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
FROM b)
SELECT sinistro_id, coalesce(nr_ptc_aviso, '') AS protocolo, categoria, produto_id, situacao,
       coalesce(solicitante_id, 0) AS solicitante_id,
       CAST(day(dt_aviso_sinistro) AS INTEGER) AS dia, CAST(month(dt_aviso_sinistro) AS INTEGER) AS mes,
       CAST(year(dt_aviso_sinistro) AS INTEGER) AS ano,
       ['JANEIRO','FEVEREIRO','MARÇO','ABRIL','MAIO','JUNHO','JULHO','AGOSTO','SETEMBRO','OUTUBRO','NOVEMBRO','DEZEMBRO'][month(dt_aviso_sinistro)] || '/' || lpad(CAST(year(dt_aviso_sinistro) AS VARCHAR), 4, '0') AS mes_ano
FROM scope
