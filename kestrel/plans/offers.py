"""Offer catalogue: a second source model (offer plans -> packages -> templates ->
services, plus a service order and exclusion list) fitted to the flat plan document
shape.

Ids are moved into their own range (``id_base`` + id) so they cannot collide with the
assistance catalogue; a path that reaches no service yields a service with id 0. The
contract code comes from keywords in the plan name, the top-plan flag marks every plan
whose package count equals the catalogue-wide maximum, and the questionnaire is an
empty array (offers have none). Each hop is a left join, so path multiplicity is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import classify_keywords, null_default, offset_id
from kestrel.operators.nesting import nest_children
from kestrel.plans.catalogue import (CATEGORY_DOC, CONTRACT_CODE_DEFAULT, CONTRACT_CODE_RULES, QUESTION_DOC,
                                     SERVICE_DOC)

ID_BASE = 100000
PARTNER_CODE = "1000"
LIMIT_TYPE = "M"


def service_items(service_order: DataFrame) -> DataFrame:
    """Per (service, display order, priority flag): the list of items not included."""
    return service_order.groupBy(
        F.coalesce(F.col("id_servico"), F.lit(0)).alias("id_assistencia"),
        F.coalesce(F.col("id_ordem"), F.lit(100)).alias("ordem_oferta"),
        (F.lower(F.coalesce(F.col("emergencial"), F.lit(""))) == F.lit("s")).alias("prioritario_oferta"),
    ).agg(F.sort_array(F.collect_list(F.coalesce(F.col("itens_nao_inclusos"), F.lit("")))).alias("itens"))


def _chain(offer_plan: DataFrame, plan_package: DataFrame, offer_package: DataFrame,
           template_package: DataFrame, package: DataFrame, how: str) -> DataFrame:
    return (offer_plan.select("id_oferta_plano", "nm_plano")
            .join(plan_package.select("id_oferta_plano", "id_oferta_pacote_assistencia"), "id_oferta_plano", how)
            .join(offer_package.select("id_oferta_pacote_assistencia", "id_chassi_pacote_assistencia"),
                  "id_oferta_pacote_assistencia", how)
            .join(template_package.select("id_chassi_pacote_assistencia", "id_pacote_assistencia"),
                  "id_chassi_pacote_assistencia", how)
            .join(package.select("id_pacote_assistencia", "qt_limite_acionamento"), "id_pacote_assistencia", how))


def top_offer_plans(offer_plan: DataFrame, plan_package: DataFrame, offer_package: DataFrame,
                    template_package: DataFrame, package: DataFrame) -> DataFrame:
    """Plans whose count of reachable packages equals the maximum over all plans."""
    reached = _chain(offer_plan, plan_package, offer_package, template_package, package, "inner")
    counts = reached.groupBy("id_oferta_plano").agg(F.count("id_pacote_assistencia").alias("pacotes"))
    top = counts.agg(F.max("pacotes").alias("pacotes"))
    return counts.join(F.broadcast(top), "pacotes", "inner").select("id_oferta_plano")


def offer_catalogue_documents(offer_plan: DataFrame, plan_package: DataFrame, offer_package: DataFrame,
                              template_package: DataFrame, package: DataFrame, package_service: DataFrame,
                              offer_service: DataFrame, service_order: DataFrame,
                              id_base: int = ID_BASE) -> DataFrame:
    """One plan document per offer plan, in the flat plan document shape."""
    paths = (_chain(offer_plan, plan_package, offer_package, template_package, package, "left")
             .join(package_service.select("id_pacote_assistencia", "id_assistencia"), "id_pacote_assistencia", "left")
             .join(offer_service.select("id_assistencia", "nm_assistencia", "tx_descricao", "vl_assistencia",
                                        F.lit(True).alias("_found")), "id_assistencia", "left")
             .join(service_items(service_order), "id_assistencia", "left"))
    paths = paths.withColumn("_sid", offset_id(F.when(F.col("_found"), F.col("id_assistencia")), id_base).cast("bigint"))
    limit = null_default("qt_limite_acionamento", 0).cast("int")
    services = nest_children(
        paths, ["id_oferta_plano"],
        {"servicoId": "_sid",
         "codigoParceiro": F.lit(PARTNER_CODE),
         "nomeServico": null_default("nm_assistencia", ""),
         "descricaoServico": null_default("tx_descricao", ""),
         "franquiaValorMonetario": null_default(F.col("vl_assistencia").cast("double"), 0.0),
         "franquiaQuantidade": limit,
         "limiteAcionamentos": limit,
         "tipoFranquiaServico": F.lit(LIMIT_TYPE),
         "prioritario": null_default("prioritario_oferta", False),
         "ordem": null_default("ordem_oferta", 100).cast("int"),
         "diasAcionamento": F.lit(0),
         "itensNaoInclusos": F.col("itens"),
         "questionario": F.array().cast(T.ArrayType(QUESTION_DOC))},
        order=["ordem_oferta", "_sid", "id_pacote_assistencia"], name="servicos")
    top = top_offer_plans(offer_plan, plan_package, offer_package, template_package, package).withColumn(
        "_top", F.lit(True))
    plans = offer_plan.select("id_oferta_plano", "nm_plano")
    return (plans.join(services, "id_oferta_plano", "left").join(top, "id_oferta_plano", "left").select(
        (F.coalesce(F.col("id_oferta_plano"), F.lit(0)) + F.lit(id_base)).cast("bigint").alias("planoId"),
        null_default("nm_plano", "").alias("nome"),
        classify_keywords("nm_plano", CONTRACT_CODE_RULES, CONTRACT_CODE_DEFAULT).cast("bigint").alias("numeroContrato"),
        F.coalesce(F.col("_top"), F.lit(False)).alias("planoReferencia"),
        F.lit(None).cast(T.ArrayType(CATEGORY_DOC)).alias("categorias"),
        F.col("servicos").cast(T.ArrayType(SERVICE_DOC)).alias("servicos")))
