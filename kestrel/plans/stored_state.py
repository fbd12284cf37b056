"""Working against stored state: claim history and its child hashes, merging a new
checklist into the stored one, patching stored hashes, looking up prior state, and
upserting timeline details.

Stored state is an input table (for example the previous run's output); every
operation is a join or grouped aggregate between it and the new rows, never a
per-claim read-modify-write loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import text_value
from kestrel.operators.sequence import number_within
from kestrel.plans.milestones import distinct_events
from kestrel.plans.timeline_texts import DETAILS

# Display names of the claim event codes (codes without a name are routine events).
EVENT_NAMES = {
    1100: "Aviso de sinistro",
    1110: "Documentos recebidos",
    1130: "Solicitação de documentos",
    1140: "Indeferimento",
    1152: "Pagamento",
    1154: "Estorno de recibo",
    1156: "Estorno de recibo",
    1190: "Reanálise",
    1201: "Solicitação atendida",
}
ROUTINE_EVENT = "Andamento do processo"


def event_names(spark) -> DataFrame:
    return spark.createDataFrame(list(EVENT_NAMES.items()), "evento_bb_id long, nome_evento string")


def case_history(events: DataFrame) -> DataFrame:
    """Each claim's history: its distinct events in sequence order with their names; the
    index is the sequence number minus one (from 0). The name table is a literal of a
    few rows and is broadcast."""
    ev = distinct_events(events.select("evento_id", "sinistro_id", "evento_bb_id", "dt_evento"))
    named = ev.join(F.broadcast(event_names(events.sparkSession)), "evento_bb_id", "left")
    numbered = number_within(named, ["sinistro_id"], ["evento_id"], name="indice", start=0)
    return numbered.select("sinistro_id", "indice", "evento_id", "evento_bb_id",
                           F.coalesce(F.col("nome_evento"), F.lit(ROUTINE_EVENT)).alias("nome_evento"),
                           "dt_evento")


def kv_children(children: DataFrame, entity: str, parent_id: str, list_name: str,
                index: str = "indice") -> DataFrame:
    """Child rows as hashes ``<entity>:<parent>:<list>:<i>`` (one field per non-null
    column), plus ``<list>.[i]`` fields on the parent hash referencing each child."""
    types = dict(children.dtypes)
    fields = [c for c in children.columns if c not in (parent_id, index)]
    child_key = F.concat(F.lit(f"{entity}:"), F.col(parent_id).cast("string"), F.lit(f":{list_name}:"),
                         F.col(index).cast("string"))
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), text_value(c, types[c]).alias("value")) for c in fields])
    child_rows = children.select(child_key.alias("kv_key"), F.inline(pairs)).filter(F.col("value").isNotNull())
    parent_rows = children.select(
        F.concat(F.lit(f"{entity}:"), F.col(parent_id).cast("string")).alias("kv_key"),
        F.concat(F.lit(f"{list_name}.["), F.col(index).cast("string"), F.lit("]")).alias("field"),
        child_key.alias("value"))
    return child_rows.unionByName(parent_rows)


def merge_checklists(stored: DataFrame, incoming: DataFrame, final_status: int = 4) -> DataFrame:
    """Merge by (claim, slot): texts and documents come from the new checklist when it
    has the slot; a stored final status is kept; otherwise the new status wins. Slots
    only in the stored checklist stay; slots only in the new one are added. ``origem``
    tells where each slot came from."""
    keys = ["sinistro_id", "indice"]
    s = stored.select(*keys, *[F.col(c).alias(f"old_{c}") for c in stored.columns if c not in keys])
    n = incoming.select(*keys, *[F.col(c).alias(f"new_{c}") for c in incoming.columns if c not in keys])
    j = s.join(n, keys, "full_outer")
    status = (F.when(F.col("old_status") == F.lit(final_status), F.lit(final_status))
              .otherwise(F.coalesce(F.col("new_status"), F.col("old_status"))))
    origin = (F.when(F.col("old_status").isNull(), F.lit("novo"))
              .when(F.col("new_status").isNull(), F.lit("armazenado")).otherwise(F.lit("ambos")))
    others = [c for c in incoming.columns if c not in keys + ["status"]]
    return j.select(*keys, *[F.coalesce(F.col(f"new_{c}"), F.col(f"old_{c}")).alias(c) for c in others],
                    status.alias("status"), origin.alias("origem"))


def patch_hashes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite single hash fields: ``stored`` (kv_key, field, value) patched by
    ``updates`` (kv_key, field, value, seq); per field the highest ``seq`` wins (stored
    values count as seq -1). Untouched fields stay. A hash key holding a large share of
    all fields is still spread: the grouping key is (hash, field)."""
    base = stored.select("kv_key", "field", "value", F.lit(-1).cast("long").alias("seq"))
    allrows = base.unionByName(updates.select("kv_key", "field", "value", F.col("seq").cast("long")))
    return allrows.groupBy("kv_key", "field").agg(F.max_by("value", "seq").alias("value"))


def lookup_state(keys: DataFrame, stored: DataFrame, key_prefix: str, id_col: str,
                 fields: list[str]) -> DataFrame:
    """Per id in ``keys``: whether a stored hash exists and the stored value of each of
    ``fields`` (null when absent). One grouped pass over the stored hashes of those ids."""
    hashed = keys.select(id_col, F.concat(F.lit(key_prefix), F.col(id_col).cast("string")).alias("kv_key"))
    found = stored.join(hashed.select("kv_key"), "kv_key", "left_semi").groupBy("kv_key").agg(
        F.lit(True).alias("existe"),
        *[F.max(F.when(F.col("field") == F.lit(f), F.col("value"))).alias(f) for f in fields])
    return hashed.join(found, "kv_key", "left").select(
        id_col, F.coalesce(F.col("existe"), F.lit(False)).alias("existe"), *fields)


DETAIL_KEY = ["sinistro_id", "etapa", "mes_ano", "nome"]


def payment_number() -> F.Column:
    """Tells payments apart, which all have one name: their number, 0 for other details."""
    return F.when(F.col("nome") == DETAILS["paid"][0], F.col("id")).otherwise(F.lit(0)).alias("_payment")


def upsert_details(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert timeline details by (claim, stage, month, name), payments also by
    number; the update with the highest ``seq`` wins. A stage's blank placeholder (empty month and name) is removed
    once the stage has a real detail."""
    cols = ["sinistro_id", "etapa", "mes_ano", "nome", "id", "dia", "descricao", "seq"]
    both = stored.select(*cols).unionByName(updates.select(*cols))
    latest = both.groupBy(*DETAIL_KEY, payment_number()).agg(F.max_by(F.struct("id", "dia", "descricao", "seq"), "seq").alias("_d"))
    latest = latest.select(*DETAIL_KEY, "_d.*")
    placeholder = (F.col("mes_ano") == F.lit("")) & (F.col("id") == F.lit(0))
    real = latest.filter(~placeholder).select("sinistro_id", "etapa").distinct()
    blanks = latest.filter(placeholder).join(real, ["sinistro_id", "etapa"], "left_anti")
    return latest.filter(~placeholder).unionByName(blanks)
