"""What the services of a plan cover, and the questionnaires that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import null_default
from kestrel.operators.joins import followed_by
from kestrel.operators.nesting import nest_children
from kestrel.operators.versions import latest_version
from kestrel.plans import catalogue as cat

#: Plans that the assistance load wrote: "carga", any one character, "abs".
LOAD_TAG = "%carga_abs%"


def plan_service_terms(plan: DataFrame, plan_service: DataFrame, service: DataFrame, names: DataFrame, exclusions: DataFrame,
                       load_tag: str = LOAD_TAG) -> DataFrame:
    """Current services of the plans whose load tag matches ``load_tag`` (a LIKE pattern): the
    service's name, its category, its limits and the items it doesn't cover.

    The tag is tested on current versions, so that an older one can't bring a plan back.
    Exclusions hold for a plan and service whatever start date they were written with."""
    plans = latest_version(plan, cat.PLAN_KEY).filter(F.col("usuario").like(load_tag)).select("plano_assistencia_id").distinct()
    services = cat.current_services(service, apply_deletes=False).select("servico_id", null_default("txt_servico", "").alias("servico"))
    return (cat.current_plan_services(plan_service).join(plans, "plano_assistencia_id", "left_semi").join(services, "servico_id")
            .join(cat.names_of(names, "service_category", "categoria_servico_id", "categoria"), "categoria_servico_id", "left")
            .join(cat.excluded_items(exclusions), ["plano_assistencia_id", "servico_id"], "left")
            .select("plano_assistencia_id", "servico_id", "dt_inicio_vigencia", "servico", "categoria",
                    null_default("limite_monetario", 0).cast("decimal(18,2)").alias("limite_monetario"),
                    null_default("limite_quantidade", 0).cast("int").alias("limite_quantidade"),
                    null_default("tipo_limite_franquia", "S").alias("tipo_limite_franquia"),
                    null_default("ordem", cat.DEFAULT_ORDER).cast("int").alias("ordem"), F.col("itens").alias("itens_nao_inclusos")))


def service_questionnaires(service: DataFrame, question: DataFrame, answer: DataFrame, names: DataFrame) -> DataFrame:
    """Every current question of a known service with its current answers in display order.
    An answer belongs to the question that its current version names."""
    answers = (latest_version(answer, cat.ANSWER_KEY)
               .join(cat.names_of(names, "answer_type", "tp_resposta_id", "nome_tipo"), "tp_resposta_id", "left")
               .select("pergunta_id", "resposta_id", null_default("resposta", "").alias("resposta"), null_default("nome_tipo", "").alias("tipo_resposta"),
                       null_default("ordem", 0).cast("int").alias("ordem"), null_default("proxima_pergunta", 0).cast("bigint").alias("proxima_pergunta")))
    nested = nest_children(answers, ["pergunta_id"], {c: c for c in ("resposta_id", "resposta", "tipo_resposta", "ordem", "proxima_pergunta")},
                           order=["ordem", "resposta_id"], name="respostas")

    def is_yes(flag: str):
        return F.coalesce(F.col(flag) == "S", F.lit(False)).alias(flag)

    return (latest_version(question, cat.QUESTION_KEY).join(service.select("servico_id"), "servico_id", "left_semi")
            .join(cat.names_of(names, "question_type", "tp_pergunta_id", "nome_tipo"), "tp_pergunta_id", "left").join(nested, "pergunta_id", "left")
            .select("servico_id", "pergunta_id", null_default("pergunta", "").alias("pergunta"), null_default("razao", "").alias("razao"),
                    null_default("nome_tipo", "").alias("tipo_pergunta"), is_yes("preparacao"), is_yes("multiplas_respostas"), "respostas"))


def plan_service_history(plan_service: DataFrame) -> DataFrame:
    """The change log of plan services as periods: each version holds from its export (``desde``)
    to that of the next one (``ate``, null for the last). A delete ends a period and starts
    none. Of versions exported at the same time the one that :func:`latest_version` prefers counts."""
    exported = "data_exportacao"
    others = [c for c in plan_service.columns if c not in (*cat.PLAN_SERVICE_KEY, exported)]
    versions = latest_version(plan_service, [*cat.PLAN_SERVICE_KEY, exported], version=others[0])
    periods = followed_by(versions, versions, cat.PLAN_SERVICE_KEY, exported, exported, "ate")
    return periods.filter(~F.col("op").eqNullSafe("D")).select(
        *cat.PLAN_SERVICE_KEY, F.col(exported).alias("desde"), "ate", "categoria_servico_id", "limite_monetario", "limite_quantidade",
        "tipo_limite_franquia", "dias_acionamento")
