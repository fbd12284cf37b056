"""SQL packs: catalogue documents described as configuration instead of code.

A pack is a manifest (tables with their keys and columns) and named Spark SQL stages.
:func:`kestrel.sources.manifest.manifest_scan` registers one view per table with a
version rank ``linha`` (1 = newest export of a key), and
:func:`kestrel.sources.manifest.sql_stages` runs the stages in lexical name order. The
flat catalogue pack below builds the same documents as
:func:`kestrel.plans.catalogue.plan_documents_flat`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.catalogue import PLAN_DOC
from kestrel.sources.manifest import TableSpec, manifest_scan, restrict_to_keys, sql_stages

FLAT_CATALOGUE_MANIFEST = {
    "pk_plan": TableSpec(pk=("plano_assistencia_id", "dt_inicio_vigencia"), source="plan"),
    "pk_plan_service": TableSpec(pk=("plano_assistencia_id", "servico_id", "dt_inicio_vigencia"),
                                 source="plan_service"),
    "pk_service": TableSpec(pk=("servico_id",), source="service"),
    "pk_question": TableSpec(pk=("pergunta_id",), source="question"),
    "pk_answer": TableSpec(pk=("resposta_id",), source="answer"),
    "pk_exclusion": TableSpec(pk=("item_id",), source="plan_exclusion"),
}

# Stages run in name order; each becomes a view for the next. Arrays are sorted on
# explicit keys carried in front of each element, then the keys are dropped.
FLAT_CATALOGUE_STAGES = {
    "s1_answers": """
        SELECT pergunta_id,
               transform(sort_array(collect_list(struct(ordem AS k1, resposta_id AS k2, named_struct(
                   'respostaId', resposta_id, 'descricaoResposta', coalesce(resposta, ''),
                   'proximaPerguntaId', proxima_pergunta, 'ordemResposta', coalesce(ordem, 0),
                   'razaoResposta', coalesce(razao, ''), 'tipoResposta', CAST(tp_resposta_id AS STRING),
                   'campoReferencia', campo_referencia,
                   'dadosFonteExterna', coalesce(dados_fonte_externa = 'S', false)) AS v))), x -> x.v) AS respostas
        FROM pk_answer WHERE linha = 1 GROUP BY pergunta_id""",
    "s2_exclusions": """
        SELECT plano_assistencia_id, servico_id,
               transform(sort_array(collect_list(struct(item_id, coalesce(descricao, '') AS v))), x -> x.v) AS itens
        FROM pk_exclusion WHERE linha = 1 GROUP BY plano_assistencia_id, servico_id""",
    "s2_questions": """
        SELECT q.servico_id,
               transform(sort_array(collect_list(struct(q.pergunta_id AS k1, named_struct(
                   'perguntaId', q.pergunta_id, 'descricaoPergunta', coalesce(q.pergunta, ''),
                   'perguntaPreparacao', coalesce(q.preparacao = 'S', false),
                   'multiplasRespostas', coalesce(q.multiplas_respostas = 'S', false),
                   'razaoPergunta', q.razao, 'tipoPergunta', CAST(q.tp_pergunta_id AS STRING),
                   'respostas', a.respostas) AS v))), x -> x.v) AS questionario
        FROM pk_question q LEFT JOIN s1_answers a ON a.pergunta_id = q.pergunta_id
        WHERE q.linha = 1 GROUP BY q.servico_id""",
    "s3_services": """
        SELECT ps.plano_assistencia_id,
               transform(sort_array(collect_list(struct(coalesce(ps.ordem, 100) AS k1, ps.servico_id AS k2,
                   ps.dt_inicio_vigencia AS k3, named_struct(
                   'servicoId', ps.servico_id, 'codigoParceiro', coalesce(s.codigo_ama, ''),
                   'nomeServico', coalesce(s.txt_servico, ''), 'descricaoServico', coalesce(s.descricao, ''),
                   'franquiaValorMonetario', coalesce(CAST(ps.limite_monetario AS DOUBLE), 0D),
                   'franquiaQuantidade', coalesce(ps.limite_quantidade, 0),
                   'limiteAcionamentos', coalesce(ps.quantidade_servico, 0),
                   'tipoFranquiaServico', coalesce(ps.tipo_limite_franquia, 'S'),
                   'prioritario', coalesce(ps.prioritario = 'S', false), 'ordem', coalesce(ps.ordem, 100),
                   'diasAcionamento', coalesce(ps.dias_acionamento, 0),
                   'itensNaoInclusos', e.itens, 'questionario', q.questionario) AS v))),
                   x -> x.v) AS servicos
        FROM pk_plan_service ps
        JOIN pk_service s ON s.servico_id = ps.servico_id AND s.linha = 1
        LEFT JOIN s2_questions q ON q.servico_id = ps.servico_id
        LEFT JOIN s2_exclusions e ON e.plano_assistencia_id = ps.plano_assistencia_id AND e.servico_id = ps.servico_id
        WHERE ps.linha = 1 GROUP BY ps.plano_assistencia_id""",
    "s4_current_plans": """
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY plano_assistencia_id ORDER BY dt_inicio_vigencia DESC) AS ultima
            FROM pk_plan WHERE linha = 1) p
        WHERE ultima = 1""",
    "s5_documents": """
        SELECT p.plano_assistencia_id AS planoId, coalesce(p.nome_plano, '') AS nome,
               CAST(coalesce(try_cast(p.num_contrato AS BIGINT), 0) AS BIGINT) AS numeroContrato,
               coalesce(p.plano_referencia = 'S', false) AS planoReferencia, s.servicos
        FROM s4_current_plans p LEFT JOIN s3_services s ON s.plano_assistencia_id = p.plano_assistencia_id""",
}


def run_pack(spark: SparkSession, base: str, manifest, stages, keys: DataFrame | None = None,
             key_columns=("planoId",)) -> DataFrame:
    """Register the manifest views, run the stages and return the last one; ``keys``
    restricts the result to those root keys (incremental runs)."""
    manifest_scan(spark, base, manifest)
    out = sql_stages(spark, stages)
    return restrict_to_keys(out, keys, list(key_columns)) if keys is not None else out


def plan_documents_from_pack(spark: SparkSession, base: str, keys: DataFrame | None = None) -> DataFrame:
    """Flat plan documents built by the SQL pack, bound to the declared document type
    (the category branch, unused by the flat catalogue, is a typed null)."""
    out = run_pack(spark, base, FLAT_CATALOGUE_MANIFEST, FLAT_CATALOGUE_STAGES, keys)
    types = {f.name: f.dataType for f in PLAN_DOC.fields}
    return out.select("planoId", "nome", "numeroContrato", "planoReferencia",
                      F.lit(None).cast(types["categorias"]).alias("categorias"),
                      F.col("servicos").cast(types["servicos"]).alias("servicos"))
