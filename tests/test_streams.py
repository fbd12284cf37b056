"""Per-claim summaries kept current by the event stream: seed, touched-claim recompute,
restart without new files."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from kestrel import jobs
from kestrel.plans import milestone_state
from kestrel.plans.milestones import MILESTONE_COLUMNS
from kestrel.streaming.milestones import current_versions, maintain_milestones, maintain_summaries

SCHEMA = "evento_id long, sinistro_id long, evento_bb_id long, dt_evento timestamp_ntz"


def test_summaries_follow_the_stream(spark):
    folder = tempfile.mkdtemp(prefix="kestrel-stream-")
    landing, state, checkpoint = (os.path.join(folder, n) for n in ("landing", "state", "checkpoint"))
    claims = spark.createDataFrame([(1,), (2,), (3,)], "sinistro_id long")
    d = dt.datetime(2022, 1, 1)

    def build(events, touched):
        keys = claims if touched is None else claims.join(touched, "sinistro_id", "left_semi")
        counts = events.groupBy("sinistro_id").agg(F.count_distinct("evento_id").alias("eventos"))
        return keys.join(counts, "sinistro_id", "left").select(
            "sinistro_id", F.coalesce(F.col("eventos"), F.lit(0)).alias("eventos"))

    def run():
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        maintain_summaries(spark, stream, state, checkpoint, build, spark.createDataFrame([], SCHEMA).schema)
        return {r.sinistro_id: r.eventos for r in current_versions(spark, os.path.join(state, "summary")).collect()}

    spark.createDataFrame([(10, 1, 1100, d), (11, 1, 1110, d), (11, 1, 1110, d)], SCHEMA).write.mode("append").parquet(landing)
    assert run() == {1: 2, 2: 0, 3: 0}
    spark.createDataFrame([(20, 2, 1100, d), (12, 1, 1190, d)], SCHEMA).write.mode("append").parquet(landing)
    assert run() == {1: 3, 2: 1, 3: 0}
    assert run() == {1: 3, 2: 1, 3: 0}


def test_merged_milestones_equal_the_batch_job_however_events_arrive(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="kestrel-stream-")
    landing, state, checkpoint = (os.path.join(folder, n) for n in ("landing", "state", "checkpoint"))
    events = spark.read.parquet(f"{base}/claim_event.parquet")
    # Dealt at random, so that notices, requests and payments arrive in any order, some of them twice.
    part = F.pmod(F.xxhash64("evento_id"), F.lit(4))
    for batch in range(4):
        landed = events.filter((part == batch) | (F.col("evento_id") % 50 == batch)).coalesce(1)
        landed.write.mode("append").parquet(landing)
        found = jobs.run_milestone_stream(spark, base, landing, state, checkpoint)
    assert sorted(map(str, found.select(*MILESTONE_COLUMNS).collect())) == sorted(map(str, jobs.claim_milestones(spark, base).collect()))


def test_merged_timelines_equal_the_batch_job_however_events_arrive(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="kestrel-stream-")
    landing, state, checkpoint = (os.path.join(folder, n) for n in ("landing", "state", "checkpoint"))
    events = spark.read.parquet(f"{base}/claim_event.parquet")
    for batch in range(3):
        landed = events.filter((F.pmod(F.xxhash64("evento_id"), F.lit(3)) == batch) | (F.col("evento_id") % 50 == batch)).coalesce(1)
        landed.write.mode("append").parquet(landing)
        found = jobs.run_timeline_stream(spark, base, landing, state, checkpoint)
    assert {r.sinistro_id: r.documento for r in found.collect()} == {r.sinistro_id: r.documento for r in jobs.claim_timeline(spark, base).collect()}


PAYMENTS = ("sinistro_id long, num_recibo long, acerto_id long, situacao_op string, item_val_estimativa int, "
            "val_acerto decimal(18,2), val_correcao decimal(18,2), dt_recebimento_cliente timestamp_ntz, voucher_id long")


def test_stored_events_are_read_only_where_a_threshold_moved(spark):
    asked = []

    def events(*rows):
        return spark.createDataFrame([(i, c, code, dt.datetime(2022, 1, day), None) for i, c, code, day in rows], SCHEMA + ", num_recibo long")

    def merged(state, batch, stored):
        def history(claims):
            asked.append(sorted(r[0] for r in claims.collect()))
            return stored.join(claims, "sinistro_id", "left_semi")
        return milestone_state.advance(state, batch, history, spark.createDataFrame([], PAYMENTS))

    none = events()
    first = events((10, 1, 1100, 1), (20, 1, 1130, 2), (30, 1, 1110, 3), (40, 1, 1201, 5), (11, 2, 1100, 1), (21, 2, 1110, 2))
    state = merged(spark.createDataFrame([], milestone_state.STATE), first, none)
    # Claim 1: a late request before the last fulfilment. Claim 2: a new request after everything.
    second = merged(state, events((35, 1, 1130, 4), (50, 2, 1130, 6), (60, 2, 1201, 7)), first)
    found = {r.sinistro_id: (r.received_day, r.fulfilled_day) for r in second.collect()}
    assert asked == [[], [1]]
    assert found == {1: (dt.date(2022, 1, 3), dt.date(2022, 1, 5)), 2: (dt.date(2022, 1, 2), dt.date(2022, 1, 7))}


def test_state_rows_are_built_without_reading_the_events_again(spark):
    folder = tempfile.mkdtemp(prefix="kestrel-stream-")

    def landed(name, *rows):
        path = os.path.join(folder, name)
        spark.createDataFrame([(i, c, code, dt.datetime(2022, 1, day), receipt) for i, c, code, day, receipt in rows],
                              SCHEMA + ", num_recibo long").write.parquet(path)
        return spark.read.parquet(path)

    payments = spark.createDataFrame([(1, 7, 1, "a", 1, None, None, dt.datetime(2022, 1, 9), 1)], PAYMENTS)
    none = spark.createDataFrame([], milestone_state.STATE)
    # Events without a claim or a code, and one that comes twice.
    first = landed("first", (10, 1, 1100, 1, None), (20, 1, 1152, 4, 7), (20, 1, 1152, 4, 7), (30, None, 1100, 2, None), (40, 2, None, 2, None))
    state = milestone_state.advance(none, first, lambda claims: first.limit(0), payments)
    second = landed("second", (15, 1, 1140, 3, None), (25, 1, 1110, 5, None), (12, 2, 1100, 2, None), (50, None, 1152, 2, 7))
    rows = milestone_state.advance(state, second, lambda claims: first.join(claims, "sinistro_id", "left_semi"), payments)
    assert not any(f"{folder}/" in file for file in [*state.inputFiles(), *rows.inputFiles()])
    assert [(r.sinistro_id, r.first_notice_id, r.has_receipts, r.payments) for r in state.orderBy("sinistro_id").collect()] == [
        (1, 10, True, 1), (2, None, None, 0)]
    assert [(r.sinistro_id, r.first_notice_ts, r.last_denial_ts, r.has_receipts, r.received_day, r.payments)
            for r in rows.orderBy("sinistro_id").collect()] == [
        (1, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 3), True, dt.date(2022, 1, 5), 1),
        (2, dt.datetime(2022, 1, 2), None, False, None, 0)]


def test_batches_broadcast_no_claim_table(spark):
    folder = tempfile.mkdtemp(prefix="kestrel-stream-")
    landing, state, checkpoint = (os.path.join(folder, n) for n in ("landing", "state", "checkpoint"))
    spark.range(3).selectExpr("id sinistro_id", "'x' name").write.parquet(os.path.join(folder, "claims"))
    claims = spark.read.parquet(os.path.join(folder, "claims"))
    d = dt.datetime(2022, 1, 1)
    spark.createDataFrame([(10, 1, 1100, d), (11, 2, 1110, d), (12, 2, 1190, d)], SCHEMA).write.parquet(landing)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plans = []

    def joined(rows):
        rows = rows.join(claims, "sinistro_id")
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    maintain_milestones(
        spark, spark.readStream.schema(SCHEMA).parquet(landing), state, checkpoint, spark.createDataFrame([], SCHEMA).schema,
        lambda rows, batch, history: joined(batch.groupBy("sinistro_id").agg(F.count("*").alias("events"))),
        lambda rows, touched, history: joined(rows.drop("name")), F.lit(True))
    assert len(plans) == 4 and not any("Broadcast" in plan for plan in plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
    assert {(r.sinistro_id, r.events) for r in current_versions(spark, f"{state}/summary").collect()} == {(1, 1), (2, 2)}
