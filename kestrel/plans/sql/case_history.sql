-- Each claim's distinct events in sequence order with display names, indexed from 0.
WITH ev AS (SELECT DISTINCT evento_id, sinistro_id, evento_bb_id, dt_evento FROM claim_event),
names(evento_bb_id, nome_evento) AS (VALUES
  (1100, 'Aviso de sinistro'), (1110, 'Documentos recebidos'), (1130, 'Solicitação de documentos'),
  (1140, 'Indeferimento'), (1152, 'Pagamento'), (1154, 'Estorno de recibo'), (1156, 'Estorno de recibo'),
  (1190, 'Reanálise'), (1201, 'Solicitação atendida'))
SELECT ev.sinistro_id,
       CAST(row_number() OVER (PARTITION BY ev.sinistro_id ORDER BY ev.evento_id) - 1 AS INTEGER) AS indice,
       ev.evento_id, ev.evento_bb_id, coalesce(names.nome_evento, 'Andamento do processo') AS nome_evento, ev.dt_evento
FROM ev LEFT JOIN names ON names.evento_bb_id = ev.evento_bb_id
