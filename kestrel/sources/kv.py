"""Publishing key-value mutations.

Mutations are rows ``(kv_key, op, field, value, seq)`` with ``op`` one of ``SET`` (value
is a document), ``HSET``/``HDEL`` (one hash field), ``SADD``/``SREM`` (set member in
``value``) and ``DEL``. Order matters only within one unit: a whole key for
``SET``/``DEL``, one field for ``HSET``/``HDEL``, one member for ``SADD``/``SREM``. Mutations are hash-partitioned by
that unit and sorted by (unit, seq) within each partition, so each unit's mutations
reach the store in order from one task, while a set or hash with a large share of all
members is spread over many tasks. A whole-key ``DEL`` is ordered with ``SET`` on the
same key only; publish it in an earlier call than field or member updates of that key.
Mutations are sent in transactions of ``batch_size``. A transaction fails the task on any reply other
than success; a retried task resends the same transactions in the same order, which is
harmless because every mutation sets a state rather than incrementing one.

The store client is supplied by the caller through a factory called once per task:
``client.transaction(list_of_mutation_dicts) -> list_of_replies`` and ``client.close()``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sink is the one place where Python runs on executors; shipping this module's code
# with the task means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_SIZE = 10_000
OK_REPLIES = (True, "OK", b"OK", 0, 1)
MUTATION_COLUMNS = ["kv_key", "op", "field", "value", "seq"]


class StoreReplyError(RuntimeError):
    """The store answered a transaction with something other than success."""


def _send(client, batch: list[dict]) -> None:
    replies = client.transaction(batch)
    if replies is None or len(replies) != len(batch):
        raise StoreReplyError(f"expected {len(batch)} replies, got {replies!r}")
    for mutation, reply in zip(batch, replies):
        if not any(type(reply) is type(ok) and reply == ok for ok in OK_REPLIES):  # False is no 0
            raise StoreReplyError(f"store replied {reply!r} to {mutation['op']} {mutation['kv_key']}")


def as_mutations(df: DataFrame, op: str, key: str = "kv_key", field: str | None = None,
                 value: str | None = None, seq: int = 0) -> DataFrame:
    """Shape rows as mutations of one kind."""
    return df.select(
        F.col(key).alias("kv_key"), F.lit(op).alias("op"),
        (F.col(field) if field else F.lit(None)).cast("string").alias("field"),
        (F.col(value) if value else F.lit(None)).cast("string").alias("value"),
        F.lit(seq).cast("long").alias("seq"))


def hash_changes(stored: DataFrame, current: DataFrame, seq: int = 0) -> DataFrame:
    """Mutations that turn the stored hashes (kv_key, field, value) into the current ones:
    ``HSET`` for new or changed fields, ``HDEL`` for fields no longer present (stale list
    slots included); unchanged fields send nothing."""
    j = (stored.select("kv_key", "field", F.col("value").alias("_old"))
         .join(current.select("kv_key", "field", F.col("value").alias("_new")), ["kv_key", "field"], "full_outer"))
    op = (F.when(F.col("_new").isNull(), F.lit("HDEL"))
          .when(F.col("_old").isNull() | (F.col("_old") != F.col("_new")), F.lit("HSET")))
    return j.select("kv_key", op.alias("op"), "field", F.col("_new").alias("value"),
                    F.lit(seq).cast("long").alias("seq")).filter(F.col("op").isNotNull())


def set_changes(stored: DataFrame, current: DataFrame, seq: int = 0) -> DataFrame:
    """``SADD`` for members new to a set, ``SREM`` for members no longer in it, from
    (kv_key, member) rows."""
    old = stored.select("kv_key", "member").distinct()
    new = current.select("kv_key", "member").distinct()
    added = new.join(old, ["kv_key", "member"], "left_anti").select(
        "kv_key", F.lit("SADD").alias("op"), F.lit(None).cast("string").alias("field"),
        F.col("member").alias("value"), F.lit(seq).cast("long").alias("seq"))
    removed = old.join(new, ["kv_key", "member"], "left_anti").select(
        "kv_key", F.lit("SREM").alias("op"), F.lit(None).cast("string").alias("field"),
        F.col("member").alias("value"), F.lit(seq).cast("long").alias("seq"))
    return added.unionByName(removed)


def publish(mutations: DataFrame, client_factory: Callable[[], object], batch_size: int = BATCH_SIZE,
            num_partitions: int | None = None) -> None:
    """Send ``mutations`` to the store, in order per key, in transactions of
    ``batch_size``."""
    parts = num_partitions or int(mutations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole_key = F.col("op").isin("SET", "DEL")
    member = F.when(F.col("op").isin("HSET", "HDEL"), F.col("field")).otherwise(F.col("value"))
    unit = F.when(whole_key, F.lit(None).cast("string")).otherwise(member)
    ordered = (mutations.select(*MUTATION_COLUMNS).withColumn("_unit", unit)
               .repartition(parts, "kv_key", "_unit")
               .sortWithinPartitions("kv_key", "_unit", "seq").drop("_unit"))

    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: list[dict] = []
            for row in rows:
                batch.append(row.asDict())
                if len(batch) >= batch_size:
                    _send(client, batch)
                    batch = []
            if batch:
                _send(client, batch)
        finally:
            client.close()

    ordered.foreachPartition(run)


class DryRun:
    """A client that accepts every transaction and sends nothing. Callers that want a record
    of what was published store the mutations as a table first and publish that."""

    def transaction(self, batch: list[dict]) -> list[str]:
        return ["OK"] * len(batch)

    def close(self) -> None:
        pass
