"""Serving views of in-scope claims: header, key-value hashes and index sets, request
texts and document checklists, timeline stages and payment entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import date_parts, is_blank, key_template, money_text, month_label, text_value
from kestrel.operators.joins import join_spread
from kestrel.operators.sequence import number_within
from kestrel.plans.milestones import CODES, EventCodes, distinct_events
from kestrel.plans.scope import RURAL


def claim_header(scope: DataFrame) -> DataFrame:
    """Display header: protocol ('' for null; blanks kept), notice day, month and year,
    month label, requester (0 for null), category, product and claim status."""
    dia, mes, ano = date_parts("dt_aviso_sinistro")
    return scope.select(
        "sinistro_id",
        F.coalesce(F.col("nr_ptc_aviso"), F.lit("")).alias("protocolo"),
        "categoria", "produto_id", "situacao",
        F.coalesce(F.col("solicitante_id"), F.lit(0)).cast("bigint").alias("solicitante_id"),
        dia.alias("dia"), mes.alias("mes"), ano.alias("ano"),
        month_label("dt_aviso_sinistro").alias("mes_ano"),
    )


def kv_hashes(df: DataFrame, entity: str, id_col: str,
              references: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Rows as ``<entity>:<id>`` hashes: one (field, value) per non-null column other than
    the id; ``references`` adds fields ``name -> '<prefix>:<column value>'``. Values are
    strings (see :func:`text_value`). Output: (kv_key, field, value)."""
    references = references or {}
    types = dict(df.dtypes)
    pairs = [F.struct(F.lit(c).alias("field"), text_value(c, types[c]).alias("value"))
             for c in df.columns if c != id_col]
    for field, (prefix, column) in references.items():
        ref = F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{prefix}:"), F.col(column).cast("string")))
        pairs.append(F.struct(F.lit(field).alias("field"), ref.alias("value")))
    key = key_template(f"{entity}:", F.col(id_col))
    return (df.select(key.alias("kv_key"), F.inline(F.array(*pairs)))
              .filter(F.col("value").isNotNull()))


def claim_kv_hashes(scope: DataFrame) -> DataFrame:
    """In-scope claims as ``claim:<id>`` hashes with a ``requester`` reference."""
    return kv_hashes(scope, "claim", "sinistro_id", {"requester": ("requester", "solicitante_id")})


def kv_indexes(df: DataFrame, entity: str, id_col: str, by: dict[str, str]) -> DataFrame:
    """Membership sets as (kv_key, member): ``<entity>:all`` holds every id; for each
    ``name -> column`` the set ``<entity>:<name>:<value>`` holds the ids with that value
    (null or blank values skipped, values compared exactly); ``<entity>:<id>:idx`` holds
    the keys of the sets the id belongs to."""
    ident = F.col(id_col).cast("string")
    memberships = [F.lit(f"{entity}:all")]
    for name, column in by.items():
        memberships.append(F.when(~is_blank(column), F.concat(F.lit(f"{entity}:{name}:"), F.col(column))))
    sets = (df.select(ident.alias("member"), F.explode(F.array(*memberships)).alias("kv_key"))
              .filter(F.col("kv_key").isNotNull()))
    reverse = sets.select(F.concat(F.lit(f"{entity}:"), F.col("member"), F.lit(":idx")).alias("kv_key"),
                          F.col("kv_key").alias("member"))
    return sets.select("kv_key", "member").unionByName(reverse).distinct()


def claim_kv_indexes(scope: DataFrame) -> DataFrame:
    return kv_indexes(scope, "claim", "sinistro_id", {"protocol": "nr_ptc_aviso"})


def request_text(lines: DataFrame, events: DataFrame, codes: EventCodes = CODES,
                 chunk_lines: int = 1024) -> DataFrame:
    """Text of each document request: its non-null lines in ``seq_detalhe`` order, each
    preceded by one space. Lines of other events are dropped before grouping.

    The text is assembled in two levels: lines are first joined within chunks of
    consecutive line numbers (``chunk_lines`` per chunk, spread over tasks), then the
    chunks of each event are joined in order, so an event with a very large share of
    all lines does not sort and join every line in one task; only its final text, the
    output row itself, is built in one place."""
    requests = distinct_events(events.filter(F.col("evento_bb_id").isin(*codes.request))
                               .select("evento_id", "sinistro_id"))
    kept = (lines.filter(F.col("descricao").isNotNull())
                 .dropDuplicates(["evento_id", "seq_detalhe"])
                 .join(requests.select("evento_id"), "evento_id", "left_semi"))
    chunk = F.floor(F.col("seq_detalhe") / F.lit(chunk_lines)).cast("long")
    pieces = kept.groupBy("evento_id", chunk.alias("_chunk")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("seq_detalhe", "descricao"))),
                                 lambda x: F.concat(F.lit(" "), x["descricao"])), "").alias("_text"))
    texts = pieces.groupBy("evento_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_chunk", "_text"))),
                                 lambda x: x["_text"]), "").alias("texto"))
    return texts.join(requests, "evento_id", "inner").select("evento_id", "sinistro_id", "texto")


def claim_request_checklist(texts: DataFrame, summary: DataFrame, document_type: int = 1189) -> DataFrame:
    """One checklist item per request with text, numbered from 0 per claim by sequence;
    status 4 when a fulfilment event follows the request, else 1."""
    items = join_spread(texts, summary.select("sinistro_id", "last_fulfilment_id"), "sinistro_id", "evento_id", "left")
    numbered = number_within(items, ["sinistro_id"], ["evento_id"], name="indice", start=0)
    fulfilled = F.coalesce(F.col("last_fulfilment_id") > F.col("evento_id"), F.lit(False))
    return numbered.select(
        "sinistro_id", "indice", "evento_id", F.lit(document_type).cast("bigint").alias("tp_documento_id"),
        F.col("texto").alias("descricao"), F.when(fulfilled, F.lit(4)).otherwise(F.lit(1)).alias("status"))


def checklist_complete(items: DataFrame, pending_status: int = 1) -> DataFrame:
    """Per claim with items: whether none is pending, and how many are."""
    pending = F.count_if(F.col("status") == F.lit(pending_status))
    return items.groupBy("sinistro_id").agg(
        (pending == 0).alias("complete"), pending.cast("bigint").alias("pending"))


def checklist_outcome(lines: DataFrame, events: DataFrame, summary: DataFrame, codes: EventCodes = CODES) -> DataFrame:
    """:func:`checklist_complete` of the request checklist without building its texts: a
    request with any line is an item, pending unless a fulfilment follows it."""
    requests = distinct_events(events.filter(F.col("evento_bb_id").isin(*codes.request)).select("evento_id", "sinistro_id"))
    listed = requests.join(lines.filter(F.col("descricao").isNotNull()).select("evento_id"), "evento_id", "left_semi")
    items = join_spread(listed, summary.select("sinistro_id", "last_fulfilment_id"), "sinistro_id", "evento_id", "left")
    fulfilled = F.coalesce(F.col("last_fulfilment_id") > F.col("evento_id"), F.lit(False))
    return checklist_complete(items.select("sinistro_id", F.when(fulfilled, F.lit(4)).otherwise(F.lit(1)).alias("status")))


#: Stages of a new timeline, (number, short name), per category.
SEED_LAYOUTS = {
    RURAL: [(1, "notice"), (2, "documents"), (3, "inspection"), (4, "analysis"), (5, "result")],
    "VIDA": [(1, "notice"), (2, "documents"), (3, "analysis"), (4, "result")],
}


def timeline_layout(spark, layouts=SEED_LAYOUTS) -> DataFrame:
    rows = [(cat, n, name) for cat, stages in layouts.items() for n, name in stages]
    return spark.createDataFrame(rows, "categoria string, numero int, etapa string")


def claim_timeline_seed(scope: DataFrame, existing: DataFrame | None = None,
                        layouts=SEED_LAYOUTS) -> DataFrame:
    """Initial stages of every in-scope claim without a stored timeline. The notice stage
    starts done (status 3) with its three details (notice made, protocol number, claim
    number), two when the protocol is blank; other stages start at 0 with a placeholder.
    The layout is a literal table of a few rows, so it is broadcast."""
    claims = scope.select("sinistro_id", "categoria", "nr_ptc_aviso")
    if existing is not None:
        claims = claims.join(existing.select("sinistro_id").distinct(), "sinistro_id", "left_anti")
    layout = timeline_layout(scope.sparkSession, layouts)
    stages = claims.join(F.broadcast(layout), "categoria", "inner")
    notice = F.col("numero") == 1
    return stages.select(
        "sinistro_id", "numero", "etapa",
        F.when(notice, F.lit(3)).otherwise(F.lit(0)).alias("status"),
        F.when(notice, F.when(is_blank("nr_ptc_aviso"), F.lit(2)).otherwise(F.lit(3)))
         .otherwise(F.lit(1)).alias("detalhes"))


def numbered_payments(effective: DataFrame) -> DataFrame:
    """Effective payments numbered from 1 per claim by payment day, event and
    settlement, with the amount as display text."""
    numbered = number_within(effective, ["sinistro_id"], ["data_efetivacao", "evento_id", "acerto_id"],
                             name="indice", start=1)
    return numbered.withColumn("valor_texto", money_text("val_pago"))


def claim_timeline_payments(effective: DataFrame) -> DataFrame:
    """Result-stage entries: one per effective payment with its number, day, month label
    and amount text."""
    return numbered_payments(effective).select(
        "sinistro_id", "indice", F.dayofmonth("data_efetivacao").alias("dia"),
        month_label("data_efetivacao").alias("mes_ano"), "valor_texto")
