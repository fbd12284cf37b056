"""Claim records completed from the rows of many kinds that belong to a claim, and the full
document checklist.

``children`` holds further rows of claims from several sources, told apart by ``fonte``; each
source fills columns of its own. ``names`` holds many lists of names the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.refresh import change_index
from kestrel.plans.case_documents import FULFILLED, PENDING
from kestrel.plans.catalogue import names_of
from kestrel.plans.milestones import claim_paid_total

EXCLUDED_DOCUMENT = (1, 1076)
#: Shown where a document has no name.
BLANK_NAME = " "


def claim_record(scope: DataFrame, children: DataFrame, payments: DataFrame, item: int = 1) -> DataFrame:
    """Each in-scope claim with its current external id, open estimate, paid total and open
    coverages. A row is open while it has no end date. All kinds of child rows are reduced in
    one aggregate per claim, so that none multiplies another."""
    def open_row(kind: str, end: str, value: Column, *conditions: Column) -> Column:
        found = (F.col("fonte") == kind) & F.col(end).isNull()
        for condition in conditions:
            found = found & condition
        return F.when(found, value)

    external = open_row("claim_external_id", "dt_fim_vigencia", F.struct("dt_inicio_vigencia", "sinistro_bb"), F.col("sinistro_bb").isNotNull())
    estimate = open_row("claim_estimate", "dt_fim_estimativa", F.col("val_estimado"), F.col("item_val_estimativa") == item)
    coverage, value = F.col("tp_cobertura_id"), F.col("val_estimativa")
    # Whether a field is null comes before it, so that nulls are last.
    covered = open_row("coverage", "dt_fim_vigencia", F.struct(
        coverage.isNull().alias("a"), coverage.alias("tp_cobertura_id"), value.isNull().alias("b"), value.alias("val_estimativa")))
    reduced = children.groupBy("sinistro_id").agg(F.max(external).alias("external"), F.max(estimate).alias("valor_estimado"),
                                                  F.sort_array(F.collect_set(covered)).alias("coverages"))
    zero = F.lit(0)
    coverages = F.transform("coverages", lambda c: F.struct(c["tp_cobertura_id"].alias("tp_cobertura_id"), c["val_estimativa"].alias("val_estimativa")))
    none = F.array().cast("array<struct<tp_cobertura_id:bigint,val_estimativa:decimal(18,2)>>")
    return (scope.select("sinistro_id").join(reduced, "sinistro_id", "left").join(claim_paid_total(scope, payments), "sinistro_id")
            .select("sinistro_id", F.coalesce("external.sinistro_bb", zero).cast("bigint").alias("sinistro_bb"),
                    F.coalesce("valor_estimado", zero).cast("decimal(18,2)").alias("valor_estimado"), "valor_pago",
                    F.coalesce(coverages, none).alias("coberturas")))


def claim_document_checklist(scope: DataFrame, summary: DataFrame, children: DataFrame, names: DataFrame,
                             excluded: tuple[int, int] = EXCLUDED_DOCUMENT) -> DataFrame:
    """The documents that each in-scope claim's first notice asks for, then those of its later
    requirements, numbered together from 0. Notice documents are fulfilled once documents were
    received after the notice, the others once their requirement is met. Requirement documents
    without a name in ``names`` are left out, and so is the ``excluded`` (requirement, document)."""
    first = summary.filter("first_notice_id is not null").select(
        "sinistro_id", F.col("first_notice_id").alias("evento_id"), F.coalesce(F.col("last_received_id") > F.col("first_notice_id"), F.lit(False)).alias("done"))
    documents = children.filter("documento_id is not null")
    asked = (documents.filter("fonte = 'event_document'").select("evento_id", "documento_id").join(first, "evento_id")
             .join(names_of(names, "document", "documento_id", "nome"), "documento_id", "left")
             .select("sinistro_id", F.lit("documento_tb").alias("tabela"), F.lit(None).cast("int").alias("seq_exigencia"), "documento_id", "nome", "done"))

    requirement = ["sinistro_id", "seq_exigencia"]
    met = (children.filter("fonte = 'requirement'").groupBy(*requirement).agg(F.bool_or(F.col("dt_atendida").isNotNull()).alias("done")))
    demanded = (documents.filter("fonte = 'requirement_document'").select(*requirement, "documento_id")
                .filter(~((F.col("seq_exigencia") == excluded[0]) & (F.col("documento_id") == excluded[1])))
                .join(met, requirement).join(names_of(names, "document_type", "documento_id", "nome"), "documento_id")
                .select("sinistro_id", F.lit("tp_documento_tb").alias("tabela"), "seq_exigencia", "documento_id", "nome", "done"))

    items = asked.unionByName(demanded).join(scope.select("sinistro_id"), "sinistro_id", "left_semi").distinct()
    # Notice documents have no requirement number, and nulls come first.
    indexed = change_index(items.withColumn("place", F.struct("seq_exigencia", "tabela", "documento_id")), ["sinistro_id"], "place")
    return indexed.select("sinistro_id", "indice", "tabela", "seq_exigencia", "documento_id", F.coalesce("nome", F.lit(BLANK_NAME)).alias("nome"),
                          F.when(F.col("done"), FULFILLED).otherwise(PENDING).alias("status"))


def claim_turnaround(milestones: DataFrame, claims: DataFrame) -> DataFrame:
    """Per category and month of notice, and per category as a whole (``mes`` null): claims
    notified, paid, denied and closed, and the median number of days from notice to closure."""
    notice = F.col("dt_aviso_sinistro").cast("date")
    rows = milestones.join(claims.select("sinistro_id", notice.alias("aviso")), "sinistro_id").select(
        "categoria", F.trunc("aviso", "month").alias("mes"), "first_paid", "denied", "closed", F.datediff("closed", "aviso").alias("dias"))
    return (rows.groupingSets([["categoria", "mes"], ["categoria"]], "categoria", "mes")
            .agg(F.count("*").alias("avisados"), F.count("first_paid").alias("pagos"), F.count("denied").alias("indeferidos"),
                 F.count("closed").alias("encerrados"), F.median("dias").alias("mediana_dias")))
