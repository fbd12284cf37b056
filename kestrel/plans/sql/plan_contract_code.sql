-- Contract code from keywords in the current plan's name.
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY plano_assistencia_id, dt_inicio_vigencia
        ORDER BY data_exportacao DESC, nome_plano DESC NULLS LAST, num_contrato DESC NULLS LAST,
                 plano_referencia DESC NULLS LAST, usuario DESC NULLS LAST, op DESC NULLS LAST) AS rn
    FROM plan) t WHERE rn = 1),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY plano_assistencia_id ORDER BY dt_inicio_vigencia DESC) AS rn
    FROM v) t WHERE rn = 1)
SELECT plano_assistencia_id,
       CAST(CASE WHEN contains(lower(coalesce(nome_plano, '')), 'essencial') THEN 548441
                 WHEN contains(lower(coalesce(nome_plano, '')), 'total') THEN 551137
                 ELSE 551139 END AS BIGINT) AS numero_contrato
FROM p
