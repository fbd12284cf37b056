"""Assistance-plan catalogue: current snapshots, nested plan documents and their
key-value projection.

Tables (change logs, one row per exported version):
plan (root) <- plan_service (holds the root key) <- service <- question <- answer, and
plan_exclusion, the items that a service of a plan doesn't cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import classify_keywords, flag_to_bool, null_default
from kestrel.operators.nesting import nest_children, nest_global
from kestrel.operators.versions import latest_per_key, latest_version

PLAN_KEY = ["plano_assistencia_id", "dt_inicio_vigencia"]
PLAN_SERVICE_KEY = ["plano_assistencia_id", "servico_id", "dt_inicio_vigencia"]
SERVICE_KEY = ["servico_id"]
QUESTION_KEY = ["pergunta_id"]
ANSWER_KEY = ["resposta_id"]
EXCLUSION_KEY = ["item_id"]

# Contract-code rules on the lower-cased plan name: first keyword found wins.
CONTRACT_CODE_RULES = [("essencial", 548441), ("total", 551137)]
CONTRACT_CODE_DEFAULT = 551139


def current_plan_services(plan_service: DataFrame) -> DataFrame:
    """Newest version of every plan-service row; a delete marker is still current."""
    return latest_version(plan_service, PLAN_SERVICE_KEY)


def current_services(service: DataFrame, apply_deletes: bool = True) -> DataFrame:
    """Service master snapshot: newest version per service, dropped when that version
    is a delete (``op`` exactly ``'D'``)."""
    return latest_version(service, SERVICE_KEY, apply_deletes=apply_deletes)


def current_plans(plan: DataFrame) -> DataFrame:
    """One row per plan id: newest version of each (id, start date), then the latest
    start date of the id."""
    versions = latest_version(plan, PLAN_KEY)
    return latest_per_key(versions, ["plano_assistencia_id"], ["dt_inicio_vigencia"])


def plan_service_children(plan_service: DataFrame) -> DataFrame:
    """Each plan's current services as an array of (servico_id, dt_inicio_vigencia,
    categoria_servico_id, ordem) sorted by service id and start date."""
    current = current_plan_services(plan_service)
    return nest_children(
        current, ["plano_assistencia_id"],
        {"servico_id": "servico_id", "dt_inicio_vigencia": "dt_inicio_vigencia",
         "categoria_servico_id": "categoria_servico_id", "ordem": "ordem"},
        order=["servico_id", "dt_inicio_vigencia", "categoria_servico_id", "ordem"],
        name="services")


def catalogue_category_list(plan_service: DataFrame) -> DataFrame:
    """Exactly one row: the distinct service categories in current use, ascending."""
    current = current_plan_services(plan_service)
    return nest_global(current, "categoria_servico_id", "categories")


def plan_contract_code(plan: DataFrame, rules=CONTRACT_CODE_RULES,
                       default: int = CONTRACT_CODE_DEFAULT) -> DataFrame:
    """Contract code of each current plan, from keywords in its name."""
    plans = current_plans(plan)
    return plans.select(
        "plano_assistencia_id",
        classify_keywords("nome_plano", rules, default).cast("bigint").alias("numero_contrato"))


def top_plans_with_ties(plan_service: DataFrame) -> DataFrame:
    """Plans whose count of distinct current services equals the catalogue-wide maximum.

    Always computed over the whole table (the maximum is global), also when documents
    are rebuilt only for changed plans. The maximum is a one-row table, so joining the
    counts to it on the count value is a broadcast equi-join, not a global window."""
    current = current_plan_services(plan_service)
    counts = current.groupBy("plano_assistencia_id").agg(
        F.count_distinct("servico_id").alias("services"))
    top = counts.agg(F.max("services").alias("services"))
    return counts.join(F.broadcast(top), on="services", how="inner").select(
        "plano_assistencia_id", "services")


ANSWER_DOC = T.StructType([
    T.StructField("respostaId", T.LongType()),
    T.StructField("descricaoResposta", T.StringType()),
    T.StructField("proximaPerguntaId", T.LongType()),
    T.StructField("ordemResposta", T.IntegerType()),
    T.StructField("razaoResposta", T.StringType()),
    T.StructField("tipoResposta", T.StringType()),
    T.StructField("campoReferencia", T.StringType()),
    T.StructField("dadosFonteExterna", T.BooleanType()),
])
QUESTION_DOC = T.StructType([
    T.StructField("perguntaId", T.LongType()),
    T.StructField("descricaoPergunta", T.StringType()),
    T.StructField("perguntaPreparacao", T.BooleanType()),
    T.StructField("multiplasRespostas", T.BooleanType()),
    T.StructField("razaoPergunta", T.StringType()),
    T.StructField("tipoPergunta", T.StringType()),
    T.StructField("respostas", T.ArrayType(ANSWER_DOC)),
])
SERVICE_DOC = T.StructType([
    T.StructField("servicoId", T.LongType()),
    T.StructField("codigoParceiro", T.StringType()),
    T.StructField("nomeServico", T.StringType()),
    T.StructField("descricaoServico", T.StringType()),
    T.StructField("franquiaValorMonetario", T.DoubleType()),
    T.StructField("franquiaQuantidade", T.IntegerType()),
    T.StructField("limiteAcionamentos", T.IntegerType()),
    T.StructField("tipoFranquiaServico", T.StringType()),
    T.StructField("prioritario", T.BooleanType()),
    T.StructField("ordem", T.IntegerType()),
    T.StructField("diasAcionamento", T.IntegerType()),
    T.StructField("itensNaoInclusos", T.ArrayType(T.StringType())),
    T.StructField("questionario", T.ArrayType(QUESTION_DOC)),
])
CATEGORY_DOC = T.StructType([
    T.StructField("nome", T.StringType()),
    T.StructField("servicos", T.ArrayType(SERVICE_DOC)),
])
PLAN_DOC = T.StructType([
    T.StructField("planoId", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("numeroContrato", T.LongType()),
    T.StructField("planoReferencia", T.BooleanType()),
    T.StructField("categorias", T.ArrayType(CATEGORY_DOC)),
    T.StructField("servicos", T.ArrayType(SERVICE_DOC)),
])


def names_of(names: DataFrame, kind: str, code: str, name: str) -> DataFrame:
    """One list out of a table of many: ``code`` and ``name``, one row per code."""
    return (names.filter(F.col("fonte") == kind).dropDuplicates(["codigo"])
            .select(F.col("codigo").alias(code), F.col("nome").alias(name)))


def excluded_items(exclusions: DataFrame) -> DataFrame:
    """``itens``: texts of the items that each plan and service leaves out, by item id,
    whatever start date they were written with."""
    return (latest_version(exclusions, EXCLUSION_KEY).groupBy("plano_assistencia_id", "servico_id")
            .agg(F.sort_array(F.collect_list(F.struct("item_id", null_default("descricao", "").alias("descricao")))).alias("items"))
            .select("plano_assistencia_id", "servico_id", F.col("items.descricao").alias("itens")))


def _named_types(rows: DataFrame, names: DataFrame | None, kind: str, code: str) -> DataFrame:
    """``rows`` with the type in ``code`` replaced by its name ('' without one); as it is, without ``names``."""
    if names is None:
        return rows
    return (rows.join(names_of(names, kind, code, "_name"), code, "left")
            .withColumn(code, null_default("_name", "")).drop("_name"))


def _offered_services(plan_service: DataFrame, service: DataFrame, question: DataFrame, answer: DataFrame,
                      exclusions: DataFrame | None = None, names: DataFrame | None = None) -> DataFrame:
    """Current plan-service rows joined to their service's document fields (service
    master, questionnaire and answers nested bottom-up) and to the items they exclude. A
    popular service's subtree is built once and shared by every plan offering it."""
    answers = _named_types(latest_version(answer, ANSWER_KEY), names, "answer_type", "tp_resposta_id")
    questions = _named_types(latest_version(question, QUESTION_KEY), names, "question_type", "tp_pergunta_id")
    services = latest_version(service, SERVICE_KEY)
    answer_lists = nest_children(
        answers, ["pergunta_id"],
        {"respostaId": "resposta_id",
         "descricaoResposta": null_default("resposta", ""),
         "proximaPerguntaId": "proxima_pergunta",
         "ordemResposta": null_default("ordem", 0),
         "razaoResposta": null_default("razao", ""),
         "tipoResposta": "tp_resposta_id",
         "campoReferencia": "campo_referencia",
         "dadosFonteExterna": flag_to_bool("dados_fonte_externa")},
        order=["ordem", "resposta_id"], name="respostas")
    question_rows = questions.join(answer_lists, on="pergunta_id", how="left")
    question_lists = nest_children(
        question_rows, ["servico_id"],
        {"perguntaId": "pergunta_id",
         "descricaoPergunta": null_default("pergunta", ""),
         "perguntaPreparacao": flag_to_bool("preparacao"),
         "multiplasRespostas": flag_to_bool("multiplas_respostas"),
         "razaoPergunta": "razao",
         "tipoPergunta": "tp_pergunta_id",
         "respostas": "respostas"},
        order=["pergunta_id"], name="questionario")
    service_docs = (services.join(question_lists, on="servico_id", how="left")
                    .select("servico_id", "codigo_ama", "txt_servico", F.col("descricao").alias("descricao_servico"),
                            "questionario"))
    offered = current_plan_services(plan_service).withColumn("ordem", null_default("ordem", DEFAULT_ORDER))
    offered = offered.join(service_docs, on="servico_id", how="inner")
    if exclusions is None:
        return offered.withColumn("itens", F.lit(None).cast(T.ArrayType(T.StringType())))
    return offered.join(excluded_items(exclusions), ["plano_assistencia_id", "servico_id"], "left")


def _service_fields() -> dict:
    """Service document fields with their display defaults."""
    return {
        "servicoId": "servico_id",
        "codigoParceiro": null_default("codigo_ama", ""),
        "nomeServico": null_default("txt_servico", ""),
        "descricaoServico": null_default("descricao_servico", ""),
        "franquiaValorMonetario": null_default(F.col("limite_monetario").cast("double"), 0.0),
        "franquiaQuantidade": null_default("limite_quantidade", 0),
        "limiteAcionamentos": null_default("quantidade_servico", 0),
        "tipoFranquiaServico": null_default("tipo_limite_franquia", "S"),
        "prioritario": flag_to_bool("prioritario"),
        "ordem": "ordem",
        "diasAcionamento": null_default("dias_acionamento", 0),
        "itensNaoInclusos": "itens",
        "questionario": "questionario",
    }


#: By the order that a document shows.
SERVICE_ORDER = ["ordem", "servico_id", "dt_inicio_vigencia"]
DEFAULT_ORDER = 100


def _plan_header(plans: DataFrame) -> list:
    return [F.col("plano_assistencia_id").alias("planoId"),
            null_default("nome_plano", "").alias("nome"),
            null_default(F.col("num_contrato").try_cast("bigint"), 0).cast("bigint").alias("numeroContrato"),
            flag_to_bool("plano_referencia").alias("planoReferencia")]


def plan_documents_flat(plan: DataFrame, plan_service: DataFrame, service: DataFrame,
                        question: DataFrame, answer: DataFrame, exclusions: DataFrame | None = None,
                        load_tag: str | None = None) -> DataFrame:
    """One document per current plan: plan -> services -> questions -> answers.

    Every level uses the newest version of its rows. Children are nested bottom-up and
    joined to their parent once per level. Arrays are sorted by explicit keys; a parent
    without children gets a null array. ``load_tag`` keeps only plans whose ``usuario``
    matches that SQL ``LIKE`` pattern. Plan services of every start date are attached to
    the plan id (flat catalogue), and so are their ``exclusions``.
    """
    plans = current_plans(plan)
    if load_tag is not None:
        plans = plans.filter(F.col("usuario").like(load_tag))
    offered = _offered_services(plan_service, service, question, answer, exclusions)
    service_lists = nest_children(offered, ["plano_assistencia_id"], _service_fields(), order=SERVICE_ORDER,
                                  name="servicos")
    return plans.join(service_lists, on="plano_assistencia_id", how="left").select(
        *_plan_header(plans),
        F.lit(None).cast(T.ArrayType(CATEGORY_DOC)).alias("categorias"),
        F.col("servicos").cast(T.ArrayType(SERVICE_DOC)).alias("servicos"),
    )


def plan_documents_categorised(plan: DataFrame, plan_service: DataFrame, service: DataFrame,
                               question: DataFrame, answer: DataFrame, names: DataFrame,
                               exclusions: DataFrame | None = None) -> DataFrame:
    """One document per current plan with its services grouped by category.

    Services are matched to the plan on id **and** start date; services whose category
    is null or absent from ``names`` are dropped, and so are plans left without any
    category. ``names`` also names the types of questions and answers.
    """
    plans = current_plans(plan)
    offered = _offered_services(plan_service, service, question, answer, exclusions, names).join(
        names_of(names, "service_category", "categoria_servico_id", "categoria_nome"), "categoria_servico_id")
    per_category = nest_children(offered, ["plano_assistencia_id", "dt_inicio_vigencia", "categoria_servico_id",
                                           "categoria_nome"], _service_fields(), order=SERVICE_ORDER, name="servicos")
    category_lists = nest_children(
        per_category, ["plano_assistencia_id", "dt_inicio_vigencia"],
        {"nome": "categoria_nome", "servicos": "servicos"}, order=["categoria_servico_id"], name="categorias")
    return plans.join(category_lists, on=["plano_assistencia_id", "dt_inicio_vigencia"], how="inner").select(
        *_plan_header(plans),
        F.col("categorias").cast(T.ArrayType(CATEGORY_DOC)).alias("categorias"),
        F.lit(None).cast(T.ArrayType(SERVICE_DOC)).alias("servicos"),
    )


def conform_documents(docs: DataFrame, schema: T.StructType = None) -> DataFrame:
    """Bind documents to the declared plan document type (column order, types, the
    unused branch as a typed null)."""
    return docs.to(schema or PLAN_DOC)


def plan_kv_documents(docs: DataFrame, prefix: str = "plan-", alias_key: str = "plan-top",
                      id_col: str = "planoId", flag_col: str = "planoReferencia") -> DataFrame:
    """``<prefix><id>`` -> JSON document (null fields written as null). Among flagged
    documents the one with the lowest id is also written under ``alias_key``."""
    fields = [F.col(c) for c in docs.columns]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    kv = docs.select(F.concat(F.lit(prefix), F.col(id_col).cast("string")).alias("kv_key"),
                     value.alias("kv_value"), F.col(id_col).alias("_id"), F.col(flag_col).alias("_flag"))
    top = kv.filter(F.col("_flag")).agg(F.min("_id").alias("_id"))
    alias = kv.join(F.broadcast(top), on="_id", how="inner").select(
        F.lit(alias_key).alias("kv_key"), "kv_value")
    return kv.select("kv_key", "kv_value").unionByName(alias)
