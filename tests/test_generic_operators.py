"""Generic join, refresh, manifest, mapping, routing and JSON operators."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.json import append_to, json_patch
from kestrel.operators.joins import anti_later, current_version_join, exists_later_flag, followed_by, valid_at_join
from kestrel.operators.refresh import change_index, incremental_refresh
from kestrel.sources import lake
from kestrel.sources.manifest import TableSpec, manifest_scan, sql_stages

EV = "sinistro_id long, evento_id long, evento_bb_id long, dt_evento timestamp_ntz"
D = dt.datetime(2022, 1, 1)


def test_anti_later_and_exists_flag(spark):
    rows = spark.createDataFrame([(1, 5, 1140, D), (2, 5, 1140, D), (3, 5, 1140, D)], EV)
    events = spark.createDataFrame([(1, 9, 1100, D), (2, 3, 1190, D), (2, 5, 1100, D), (3, 7, 1110, D)], EV)
    kept = {r.sinistro_id for r in anti_later(rows, events, "sinistro_id", "evento_id", [1100, 1190]).collect()}
    assert kept == {2, 3}
    flags = {r.sinistro_id: r.f for r in exists_later_flag(rows, events, "sinistro_id", "evento_id", [1110], "f").collect()}
    assert flags == {1: False, 2: False, 3: True}
    by_day = anti_later(rows.withColumn("day", F.to_date("dt_evento")), events.withColumn("dt_evento", F.lit(dt.datetime(2022, 1, 1, 23))),
                        "sinistro_id", "day", [1100], event_order=F.to_date("dt_evento"))
    assert by_day.count() == 3


def test_current_version_and_valid_at(spark):
    facts = spark.createDataFrame([(1,), (2,)], "k long")
    dim = spark.createDataFrame([(1, D, None, "a"), (1, dt.datetime(2022, 2, 1), None, "b"), (1, dt.datetime(2022, 3, 1), D, "c")],
                                "k long, start timestamp_ntz, fim timestamp_ntz, v string")
    got = {(r.k, r.v) for r in current_version_join(facts, dim, "k", "start", "fim").collect()}
    assert got == {(1, "b"), (2, None)}
    periods = spark.createDataFrame([(1, D, dt.datetime(2022, 6, 30)), (2, D, None)], "k long, s timestamp_ntz, e timestamp_ntz")
    valid = valid_at_join(facts, periods, "k", "s", "e", F.lit(dt.datetime(2022, 6, 30, 12)).cast("timestamp_ntz"))
    assert [r.k for r in valid.collect()] == [1]


def test_followed_by_minimum(spark):
    first = spark.createDataFrame([(1, 10), (1, 20)], "k long, o long")
    then = spark.createDataFrame([(1, 15, 3), (1, 25, 1), (1, 30, 0)], "k long, o long, v long")
    got = {r.o: r.m for r in followed_by(first, then, "k", "o", "v", "m").collect()}
    assert got == {10: 0, 20: 0}


def test_incremental_refresh_and_change_index(spark):
    prev = spark.createDataFrame([(1, "old"), (2, "old")], "k long, v string")
    rebuilt = spark.createDataFrame([(2, "new"), (3, "new"), (4, "other")], "k long, v string")
    changed = spark.createDataFrame([(2,), (3,)], "k long")
    assert sorted(incremental_refresh(prev, rebuilt, changed, ["k"]).collect()) == [(1, "old"), (2, "new"), (3, "new")]
    lines = spark.createDataFrame([(1, 30, 1), (1, 30, 2), (1, 40, 1), (2, 7, 1)], "c long, req long, seq int")
    got = sorted((r.c, r.req, r.seq, r.indice) for r in change_index(lines, ["c"], "req").collect())
    assert got == [(1, 30, 1, 0), (1, 30, 2, 0), (1, 40, 1, 1), (2, 7, 1, 0)]


def test_manifest_scan_and_sql_stages(spark):
    base = tempfile.mkdtemp(prefix="kestrel-manifest-")
    spark.createDataFrame([(1, "a", D), (1, "b", dt.datetime(2022, 2, 1)), (2, "c", D)],
                          "id long, nome string, data_exportacao timestamp_ntz").write.parquet(os.path.join(base, "t.parquet"))
    manifest_scan(spark, base, {"tb": TableSpec(pk=("id",), columns=("nome", "nome"), source="db.t")})
    out = sql_stages(spark, {"1_s": "SELECT id, nome FROM tb WHERE linha = 1",
                             "2_final": "SELECT id, nome FROM 1_s"})
    assert sorted(out.collect()) == [(1, "b"), (2, "c")]
    # names run in lexical order: "10_a" before "2_b"
    assert sql_stages(spark, {"2_b": "SELECT x + 1 AS x FROM 10_a", "10_a": "SELECT 1 AS x"}).collect()[0].x == 2


def test_mapping_and_routing(spark):
    df = spark.createDataFrame([("12", "x"), ("zz", "y")], "a string, b string")
    out = lake.apply_mapping(df, [("a", "string", "num", "int"), ("b", "string", "txt", "string")])
    assert out.columns == ["num", "txt"] and [r.num for r in out.collect()] == [12, None]
    assert lake.route_landing("s3a://land/prefix/dbx/dbo/Sinistro/part-0.parquet") == ("dbx", "Sinistro")


def test_json_patch_appends_nested(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField(
        "t", T.StructType([T.StructField("itens", T.ArrayType(T.StringType()))]))])
    df = spark.createDataFrame([('{"id":"12","t":{"itens":["a"]}}',)], "doc string")
    out = df.select(json_patch(F.col("doc"), schema, lambda s: append_to(s, "t.itens", F.lit("b"))
                               .withField("id", F.lit("13"))).alias("d")).collect()[0].d
    assert out == '{"id":"13","t":{"itens":["a","b"]}}'


def test_followed_by_with_hot_key_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    first_rows = [(1 if i % 3 else rnd.randint(2, 5), rnd.randint(0, 500)) for i in range(300)]
    then_rows = [(1 if i % 2 else rnd.randint(2, 5), rnd.randint(0, 500), rnd.randint(0, 1000)) for i in range(400)]
    first = spark.createDataFrame(first_rows, "k long, o long")
    then = spark.createDataFrame(then_rows, "k long, o long, v long")
    got = sorted((r.k, r.o, r.m) for r in followed_by(first, then, "k", "o", "v", "m", num_partitions=6).collect())
    expected = sorted((k, o, min((v for k2, o2, v in then_rows if k2 == k and o2 > o), default=None))
                      for k, o in first_rows)
    assert got == expected


def test_rows_of_a_hot_key_meet_in_several_tasks(spark):
    from kestrel.operators.joins import join_spread
    rows = spark.range(3000).selectExpr("id as event", "if(id % 3 = 0, 0, id) as claim")
    keys = spark.range(0, 3000, 2).selectExpr("id as claim", "id + 1 as limit")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_spread(rows, keys, "claim", "event")
        hot = joined.filter("claim = 0").groupBy(F.spark_partition_id()).count().collect()
        assert len(hot) > 2 and sum(r["count"] for r in hot) == 1000
        assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, rows.join(keys, "claim").select(*joined.columns).collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_spread_join_never_broadcasts_the_repeated_rows(spark):
    from kestrel.operators.joins import join_spread

    rows = spark.range(1000).select((F.col("id") % 10).alias("claim"), F.col("id").alias("event"))
    keys = spark.range(9).select(F.col("id").alias("claim"), (F.col("id") * 2).alias("limit"))
    for how, count in (("inner", 900), ("left", 1000), ("left_semi", 900)):
        joined = join_spread(rows, keys, "claim", "event", how)
        assert joined.count() == count
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
