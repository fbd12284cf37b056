"""Claim coverages, document checklists from notice and requirement tables, and the
promotion of stored draft claims.

These read tables that a claims system keeps next to the event log: open coverages,
the documents attached to the first notice, requirements with their documents, and
drafts (claims started online before they were registered, keyed by protocol).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.json import json_patch
from kestrel.operators.sequence import number_within
from kestrel.plans.timeline_texts import DETAILS

PENDING, FULFILLED = 1, 4


def case_coverages(scope: DataFrame, coverages: DataFrame) -> DataFrame:
    """Open coverages (no end date) of the in-scope claims, indexed from 0 per claim in
    coverage-id order."""
    open_cov = coverages.filter(F.col("dt_fim_vigencia").isNull()).join(
        scope.select("sinistro_id"), "sinistro_id", "left_semi")
    numbered = number_within(open_cov, ["sinistro_id"], ["tp_cobertura_id", "val_estimativa"], name="indice", start=0)
    return numbered.select("sinistro_id", "indice", "tp_cobertura_id", "val_estimativa")


def claim_basic_checklist(summary: DataFrame, event_documents: DataFrame, documents: DataFrame) -> DataFrame:
    """Documents of each claim's first notice, by document id (slots from 0); fulfilled
    (4) when a documents-received event follows the first notice, else pending (1)."""
    first = summary.filter(F.col("first_notice_id").isNotNull()).select(
        "sinistro_id", F.col("first_notice_id").alias("evento_id"),
        F.coalesce(F.col("last_received_id") > F.col("first_notice_id"), F.lit(False)).alias("_done"))
    docs = (first.join(event_documents.select("evento_id", "documento_id").distinct(), "evento_id", "inner")
            .join(documents.select("documento_id", "nome_exibicao", "descricao_exibicao"), "documento_id", "left"))
    numbered = number_within(docs, ["sinistro_id"], ["documento_id"], name="indice", start=0)
    return numbered.select(
        "sinistro_id", "indice", "documento_id", F.col("nome_exibicao").alias("nome"),
        F.col("descricao_exibicao").alias("descricao"),
        F.when(F.col("_done"), F.lit(FULFILLED)).otherwise(F.lit(PENDING)).alias("status"),
        F.lit("basico").alias("tipo"))


def claim_extra_checklist(requirements: DataFrame, requirement_documents: DataFrame, documents: DataFrame,
                          basic: DataFrame | None = None, excluded: tuple[int, int] | None = (1, 1076)) -> DataFrame:
    """Documents per requirement: fulfilled when the requirement has a met date, else
    pending. ``excluded`` (requirement, document) is left out. Slots continue after the
    claim's basic checklist slots, in (requirement, document) order."""
    reqs = requirements.select("sinistro_id", "seq_exigencia", "dt_atendida")
    docs = requirement_documents.select("sinistro_id", "seq_exigencia", "documento_id").distinct()
    if excluded is not None:
        docs = docs.filter(~((F.col("seq_exigencia") == F.lit(excluded[0])) & (F.col("documento_id") == F.lit(excluded[1]))))
    items = (docs.join(reqs, ["sinistro_id", "seq_exigencia"], "inner")
             .join(documents.select("documento_id", "nome_exibicao", "descricao_exibicao"), "documento_id", "left"))
    numbered = number_within(items, ["sinistro_id"], ["seq_exigencia", "documento_id"], name="_pos", start=0)
    if basic is not None:
        offsets = basic.groupBy("sinistro_id").agg((F.max("indice") + 1).alias("_off"))
        numbered = numbered.join(offsets, "sinistro_id", "left")
    else:
        numbered = numbered.withColumn("_off", F.lit(0))
    return numbered.select(
        "sinistro_id", (F.col("_pos") + F.coalesce(F.col("_off"), F.lit(0))).cast("int").alias("indice"),
        "documento_id", F.col("nome_exibicao").alias("nome"), F.col("descricao_exibicao").alias("descricao"),
        F.when(F.col("dt_atendida").isNotNull(), F.lit(FULFILLED)).otherwise(F.lit(PENDING)).alias("status"),
        F.lit("exigencia").alias("tipo"), "seq_exigencia")


def promote_drafts(claims: DataFrame, drafts: DataFrame) -> DataFrame:
    """Claims matched to a stored draft by protocol number (exact, blanks never match)
    inherit its group code, timeline (with the claim number added to the notice stage)
    and checklist; claims without a draft keep nulls. Several drafts with one protocol
    resolve to the one with the highest group code."""
    usable = drafts.filter(F.coalesce(F.col("numeroProtocolo"), F.lit("")).rlike(r"\S"))
    one = usable.groupBy("numeroProtocolo").agg(
        F.max_by(F.struct("codigoAgrupador", "timeline", "checklist"), "codigoAgrupador").alias("_d"))
    joined = claims.join(one, claims["nr_ptc_aviso"] == one["numeroProtocolo"], "left")
    promoted = F.col("numeroProtocolo").isNotNull()
    return joined.select(
        *[claims[c] for c in claims.columns],
        F.col("_d.codigoAgrupador").alias("codigoAgrupador"),
        F.when(promoted, add_claim_number(F.col("_d.timeline"), claims["sinistro_id"])).alias("timeline"),
        F.col("_d.checklist").alias("checklist"), promoted.alias("promovido"))


DETAIL_DOC = T.StructType([
    T.StructField("dia", T.IntegerType()), T.StructField("id", T.IntegerType()),
    T.StructField("nome", T.StringType()), T.StructField("descricao", T.StringType()),
    T.StructField("numeroOrdemExibicao", T.IntegerType())])
MONTH_DOC = T.StructType([
    T.StructField("nome", T.StringType()), T.StructField("numeroOrdemExibicao", T.IntegerType()),
    T.StructField("detalhes", T.ArrayType(DETAIL_DOC))])
STAGE_DOC = T.StructType([
    T.StructField("numero", T.IntegerType()), T.StructField("nome", T.StringType()), T.StructField("descricao", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("mesAno", T.ArrayType(MONTH_DOC))])
TIMELINE_DOC = T.StructType([
    T.StructField("numProtocolo", T.StringType()), T.StructField("sinistroId", T.StringType()),
    T.StructField("etapas", T.ArrayType(STAGE_DOC))])
CLAIM_NUMBER_DETAIL, CLAIM_NUMBER_TEXT = DETAILS["claim"]


def add_claim_number(timeline: str | F.Column, claim_id: F.Column) -> F.Column:
    """A stored timeline (JSON) with the claim id set and a claim-number detail (id 3)
    added to the first month of the notice stage, unless one is there already. Ids are
    parsed as text, so a timeline storing them as numbers or as strings reads alike."""
    def edit(doc: F.Column) -> F.Column:
        def month(m, i):
            day = F.coalesce(F.get(m["detalhes"], F.lit(0))["dia"], F.lit(0))  # that of the notice
            detail = F.struct(day.alias("dia"), F.lit(3).alias("id"), F.lit(CLAIM_NUMBER_DETAIL).alias("nome"),
                              F.concat(F.lit(CLAIM_NUMBER_TEXT), claim_id.cast("string")).alias("descricao"),
                              F.lit(3).alias("numeroOrdemExibicao"))
            has = F.exists(m["detalhes"], lambda d: d["id"] == 3)
            return F.when((i == 0) & ~has, m.withField("detalhes", F.array_append(m["detalhes"], detail))).otherwise(m)

        def stage(e):
            return F.when(e["numero"] == 1, e.withField("mesAno", F.transform(e["mesAno"], month))).otherwise(e)
        return doc.withField("sinistroId", claim_id.cast("string")).withField("etapas", F.transform(doc["etapas"], stage))
    text = F.col(timeline) if isinstance(timeline, str) else timeline
    return json_patch(text, TIMELINE_DOC, edit)


def retire_drafts(drafts: DataFrame, claims: DataFrame) -> DataFrame:
    """Mutations that delete every draft promoted to a claim (same non-blank protocol) and its
    index memberships: (kv_key, op, field, value, seq). A draft is a member of ``draft:all``,
    of the set of its group code and of the set of its claim's proposal; its own set
    ``draft:<protocol>:idx`` names the latter two and goes with it."""
    usable = drafts.filter(F.coalesce(F.col("numeroProtocolo"), F.lit("")).rlike(r"\S"))
    promoted = usable.select("numeroProtocolo", "codigoAgrupador").join(
        claims.select(F.col("nr_ptc_aviso").alias("numeroProtocolo"), "proposta_id").distinct(), "numeroProtocolo")
    key = F.concat(F.lit("draft:"), F.col("numeroProtocolo"))
    none = F.lit(None).cast("string")
    deletes = promoted.select(F.explode(F.array(key, F.concat(key, F.lit(":idx")))).alias("kv_key"), F.lit("DEL").alias("op"),
                              none.alias("field"), none.alias("value"), F.lit(1).cast("long").alias("seq"))
    sets = F.array(F.lit("draft:all"), F.concat(F.lit("draft:group:"), F.col("codigoAgrupador").cast("string")),
                   F.concat(F.lit("draft:proposal:"), F.col("proposta_id").cast("string")))
    removals = (promoted.select(F.explode(sets).alias("kv_key"), F.lit("SREM").alias("op"), none.alias("field"),
                                F.col("numeroProtocolo").alias("value"), F.lit(0).cast("long").alias("seq"))
                .filter(F.col("kv_key").isNotNull()))  # a draft without group code is in no such set
    return deletes.unionByName(removals).distinct()
