"""Per-claim summaries kept current from the claim event log read as a stream.

:func:`maintain_milestones` merges each batch into one state row per claim. For summaries that
can't be merged, :func:`maintain_summaries` does the following for each micro-batch
(``foreachBatch``):

1. appends its events to an event store partitioned by claim bucket and batch id (a
   replayed batch overwrites only its own partitions, so replays are idempotent);
2. recomputes the summary rows of the claims the batch touches, from every stored
   event of those claims plus the static tables (only the touched claims' buckets are
   read);
3. writes those rows to a summary folder named after the batch id.

The current summary is, per claim, the row of the highest batch id (the seed version,
written before the stream starts, covers claims that never receive an event). State
lives in tables, so no claim is evicted for age: an event for a claim last touched long
ago simply recomputes it. The stream checkpoint records committed batches; a restart
resumes after the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import hinted_broadcasts_only, released_scratch
from kestrel.sources.keysets import key_set_scan

SEED_BATCH = -1
BUCKETS = 64


def claim_bucket(key: str = "sinistro_id", buckets: int = BUCKETS):
    """Bucket of a claim in the event store (a partition column)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType()),
                                               T.StructField("batch_id", T.LongType())])


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def current_versions(spark: SparkSession, summary_dir: str, key: str = "sinistro_id") -> DataFrame:
    """Per key, the row written by the highest batch id (the schema is that of the
    written summary versions)."""
    return _latest(spark.read.parquet(summary_dir), key)


def _latest(versions: DataFrame, key: str) -> DataFrame:
    payload = [c for c in versions.columns if c not in (key, "batch_id")]
    best = versions.groupBy(key).agg(F.max_by(F.struct(*payload), F.col("batch_id")).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in payload])


def maintain_summaries(spark: SparkSession, events: DataFrame, state_dir: str, checkpoint: str,
                       build: Callable[[DataFrame, DataFrame | None], DataFrame],
                       event_schema: T.StructType) -> None:
    """Run the stream ``events`` until the files present at start are consumed.

    ``build(all_events, claims)`` returns summary rows for ``claims`` (None: every
    claim) from ``all_events``."""
    store = f"{state_dir}/events"
    summary = f"{state_dir}/summary"
    if not key_set_scan(spark, summary, T.StructType([T.StructField("sinistro_id", T.LongType())])).limit(1).count():
        empty = spark.createDataFrame([], event_schema)
        build(empty, None).write.mode("overwrite").parquet(_batch_path(summary, SEED_BATCH))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # events land in (bucket, batch) partitions: a replayed batch overwrites only its
        # own partitions, and the claims it touches are re-read from their buckets only
        (batch.withColumns({"bucket": claim_bucket(), "batch_id": F.lit(batch_id).cast("long")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(store))
        stored = spark.read.schema(_with_bucket(event_schema)).parquet(store)
        touched = (stored.filter(F.col("batch_id") == F.lit(batch_id)).select("bucket", "sinistro_id").distinct())
        mine = stored.join(touched, ["bucket", "sinistro_id"], "left_semi").drop("bucket", "batch_id")
        rows = build(mine, touched.select("sinistro_id"))
        rows.write.mode("overwrite").parquet(_batch_path(summary, batch_id))

    query = (events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def maintain_milestones(spark: SparkSession, events: DataFrame, state_dir: str, checkpoint: str, event_schema: T.StructType,
                        advance: Callable[[DataFrame, DataFrame, Callable[[DataFrame], DataFrame]], DataFrame],
                        summarise: Callable[[DataFrame, DataFrame | None, Callable[[DataFrame], DataFrame]], DataFrame],
                        stored_kinds: Column) -> None:
    """Run the stream ``events`` until the files present at start are consumed, merging each
    batch into one state row per claim.

    ``advance(state, batch, history)`` returns the new state rows of the claims in a batch;
    ``summarise(state, claims, history)`` turns state rows into summary rows (claims None: every claim).
    Events of ``stored_kinds`` are kept; ``history(claims)`` returns those of some claims, for
    states that can't be merged and summaries that list events. State, events and summaries are
    written per batch, so a replayed batch replaces its own rows and reads only those of earlier
    batches. Scratch tables are deleted after each batch. Tables are broadcast only where a hint asks
    for it, so the driver's memory does not grow with the claims."""
    with hinted_broadcasts_only(spark):  # the stream takes over the settings it is started with
        _maintain_milestones(spark, events, state_dir, checkpoint, event_schema, advance, summarise, stored_kinds)


def _maintain_milestones(spark: SparkSession, events: DataFrame, state_dir: str, checkpoint: str, event_schema: T.StructType,
                         advance: Callable, summarise: Callable, stored_kinds: Column) -> None:
    state_path, event_path, summary_path = (f"{state_dir}/{name}" for name in ("state", "events", "summary"))
    no_events = spark.createDataFrame([], event_schema)
    if not key_set_scan(spark, summary_path, T.StructType([T.StructField("sinistro_id", T.LongType())])).limit(1).count():
        no_state = advance(None, no_events, lambda claims: no_events)
        no_state.write.mode("overwrite").parquet(_batch_path(state_path, SEED_BATCH))
        no_events.write.mode("overwrite").parquet(_batch_path(event_path, SEED_BATCH))
        summarise(no_state, None, lambda claims: no_events).write.mode("overwrite").parquet(_batch_path(summary_path, SEED_BATCH))

    def merge(batch: DataFrame, batch_id: int) -> None:
        def up_to(last: int, path: str) -> DataFrame:
            return spark.read.parquet(path).filter(F.col("batch_id") <= last)

        def history(last: int) -> Callable[[DataFrame], DataFrame]:
            return lambda claims: up_to(last, event_path).drop("batch_id").join(claims, "sinistro_id", "left_semi")

        batch.filter(stored_kinds).write.mode("overwrite").parquet(_batch_path(event_path, batch_id))
        state = _latest(up_to(batch_id - 1, state_path), "sinistro_id")
        rows = advance(state, batch.select(*event_schema.names), history(batch_id - 1))
        rows.write.mode("overwrite").parquet(_batch_path(state_path, batch_id))
        rows = spark.read.parquet(_batch_path(state_path, batch_id))
        (summarise(rows, rows.select("sinistro_id"), history(batch_id))
         .write.mode("overwrite").parquet(_batch_path(summary_path, batch_id)))

    def merge_and_tidy(batch: DataFrame, batch_id: int) -> None:
        with released_scratch(spark):
            merge(batch, batch_id)

    (events.writeStream.foreachBatch(merge_and_tidy).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
