"""Hand-made cases for the reusable operators, including odd rows (ties, nulls, repeats,
blank values, a key holding a third of the rows)."""

import datetime as dt
import decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.functions.columns import flag_to_bool, is_blank, money_text, month_label
from kestrel.operators.nesting import nest_children, nest_global
from kestrel.operators.sequence import number_within
from kestrel.operators.versions import latest_version, rows_at_group_max
from kestrel.plans import scope as sc
from kestrel.plans.claim_views import kv_hashes, kv_indexes

T0 = dt.datetime(2022, 1, 1)
T1 = dt.datetime(2022, 2, 1)


def test_latest_version_ties_nulls_and_repeats(spark):
    rows = [
        (1, T0, "a", "I"), (1, T1, None, "U"), (1, T1, "b", "U"), (1, T1, "b", "U"),
        (2, T0, "x", "I"), (2, T1, "y", "D"),
        (3, T1, "z", "d"),
    ]
    df = spark.createDataFrame(rows, "k long, data_exportacao timestamp_ntz, v string, op string")
    got = {r.k: (r.v, r.op) for r in latest_version(df, ["k"]).collect()}
    assert got == {1: ("b", "U"), 2: ("y", "D"), 3: ("z", "d")}
    kept = {r.k for r in latest_version(df, ["k"], apply_deletes=True).collect()}
    assert kept == {1, 3}


def test_filter_after_latest_version_does_not_resurface_old_rows(spark):
    df = spark.createDataFrame([(1, T0, "keep"), (1, T1, "drop")], "k long, data_exportacao timestamp_ntz, v string")
    assert latest_version(df, ["k"]).filter(F.col("v") == "keep").count() == 0


def test_rows_at_group_max_keeps_ties(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, 1, "d")], "k int, o int, v string")
    assert sorted(r.v for r in rows_at_group_max(df, ["k"], "o").collect()) == ["a", "b", "d"]


def test_number_within_matches_row_number_with_hot_key(spark):
    hot = [(7, i) for i in range(600)]
    cold = [(k, i) for k in range(100) for i in range(3)]
    df = spark.createDataFrame(hot + cold, "k long, o long")
    got = number_within(df, ["k"], ["o"], name="n", start=0, num_partitions=8)
    ref = df.withColumn("n", (F.row_number().over(Window.partitionBy("k").orderBy("o")) - 1).cast("int"))
    assert got.exceptAll(ref.select(*got.columns)).count() == 0
    assert got.count() == df.count()


def test_nest_children_orders_and_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 3, None), (1, 1, "a"), (2, 5, "b")], "p int, c int, v string")
    out = {r.p: [(x.c, x.v) for x in r.items]
           for r in nest_children(df, ["p"], {"c": "c", "v": "v"}, ["c"], "items").collect()}
    assert out == {1: [(1, "a"), (3, None)], 2: [(5, "b")]}


def test_nest_global_empty_input_gives_one_empty_row(spark):
    df = spark.createDataFrame([], "c long")
    rows = nest_global(df, "c", "all").collect()
    assert len(rows) == 1 and rows[0]["all"] == []


def test_column_functions(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("1234.5"), dt.datetime(2021, 3, 9), "s", "  "), (decimal.Decimal("0.125"), dt.datetime(2021, 12, 31), None, None)],
        "v decimal(18,3), d timestamp_ntz, f string, p string")
    rows = df.select(money_text(F.col("v").cast("decimal(18,2)")).alias("m"), month_label("d").alias("l"),
                     flag_to_bool("f").alias("b"), flag_to_bool("f", ignore_case=True).alias("bi"),
                     is_blank("p").alias("blank")).collect()
    assert [r.m for r in rows] == ["R$1234,50", "R$0,13"]
    assert [r.l for r in rows] == ["MARÇO/2021", "DEZEMBRO/2021"]
    assert [r.b for r in rows] == [False, False] and [r.bi for r in rows] == [True, False]
    assert [r.blank for r in rows] == [True, True]


def test_validity_rules(spark):
    contracts = spark.createDataFrame([
        (1, "A", T0, dt.datetime(2022, 12, 31, 10)),  # last valid day: end + 1 day > as_of
        (6, "A", T0, dt.datetime(2022, 12, 31)),       # end + 1 day == as_of: not valid
        (2, "A", T0, None),                        # null end never valid
        (3, "A", T0, dt.datetime(2023, 6, 1)),     # shortened by its only amendment
        (4, "E", dt.datetime(2020, 2, 29, 10), None),  # renewal on 29 February
        (5, "E", T0, None),
    ], "proposta_id long, tipo string, dt_inicio_vigencia timestamp_ntz, dt_fim_vigencia timestamp_ntz")
    amend = spark.createDataFrame([
        (3, 314, T0, dt.datetime(2022, 6, 1)), (3, 314, T0, dt.datetime(2022, 6, 1)),
        (4, 202, dt.datetime(2020, 2, 29, 10), None),
    ], "proposta_id long, tp_endosso_id long, dt_pedido_endosso timestamp_ntz, dt_fim_vigencia_end timestamp_ntz")
    ext = {r.proposta_id: (r.effective_end, r.valid) for r in sc.validity_extended(contracts, amend, dt.datetime(2023, 1, 1)).collect()}
    assert ext[1] == (dt.datetime(2022, 12, 31, 10), True)
    assert ext[6] == (dt.datetime(2022, 12, 31), False)
    assert ext[2] == (None, False)
    assert ext[3] == (dt.datetime(2022, 6, 1), False)
    ren = {r.proposta_id: r.renewed_until for r in sc.validity_renewed(contracts, amend, dt.datetime(2023, 1, 1)).collect()}
    assert ren[4] == dt.datetime(2021, 2, 28, 10)
    assert ren[5] == dt.datetime(2023, 1, 1)


def test_kv_hashes_and_indexes(spark):
    df = spark.createDataFrame([(1, " P1 ", 9, T0), (2, "   ", None, None), (3, None, 4, T1), (4, " P1 ", 1, T0)],
                               "sinistro_id long, nr_ptc_aviso string, solicitante_id long, dt timestamp_ntz")
    h = {(r.kv_key, r.field): r.value for r in kv_hashes(df, "claim", "sinistro_id",
                                                          {"requester": ("requester", "solicitante_id")}).collect()}
    assert h[("claim:1", "dt")] == "2022-01-01 00:00:00"
    assert h[("claim:1", "requester")] == "requester:9"
    assert ("claim:2", "requester") not in h and ("claim:2", "dt") not in h
    assert h[("claim:2", "nr_ptc_aviso")] == "   "
    idx = {(r.kv_key, r.member) for r in kv_indexes(df, "claim", "sinistro_id", {"protocol": "nr_ptc_aviso"}).collect()}
    assert ("claim:protocol: P1 ", "1") in idx and ("claim:protocol: P1 ", "4") in idx
    assert not any(k.startswith("claim:protocol:") and m == "2" for k, m in idx)
    assert ("claim:2:idx", "claim:all") in idx and ("claim:1:idx", "claim:protocol: P1 ") in idx
    assert len([1 for k, m in idx if k == "claim:all"]) == 4


def test_home_rural_scope_rules(spark):
    claims = spark.createDataFrame([(1, 10, 5), (2, 11, 5), (3, 12, 5)],
                                   "sinistro_id long, proposta_id long, evento_sinistro_id long")
    claims = claims.selectExpr("*", "cast(null as string) nr_ptc_aviso", "timestamp_ntz'2022-01-02' dt_aviso_sinistro",
                               "cast(null as timestamp_ntz) dt_ocorrencia_sinistro", "'0' situacao",
                               "cast(null as long) solicitante_id")
    contracts = spark.createDataFrame([
        (10, "A", 1220, "i", T0, dt.datetime(2023, 6, 1)), (11, "A", 230, "i", T0, dt.datetime(2022, 6, 1)),
        (12, "E", 1176, "i", T0, dt.datetime(2023, 6, 1))],
        "proposta_id long, tipo string, produto_id long, situacao string, dt_inicio_vigencia timestamp_ntz, "
        "dt_fim_vigencia timestamp_ntz")
    amend = spark.createDataFrame([], "proposta_id long, tp_endosso_id long, dt_pedido_endosso timestamp_ntz, "
                                      "dt_fim_vigencia_end timestamp_ntz")
    got = {r.sinistro_id: r.categoria for r in sc.claim_scope(claims, contracts, amend, dt.datetime(2023, 1, 1),
                                                               rules=sc.SCOPE_RULES_HOME_RURAL).collect()}
    assert got == {1: sc.HOME, 3: sc.HOME}


def test_request_text_chunks_keep_line_order(spark):
    from kestrel.plans.claim_views import request_text
    lines = spark.createDataFrame([(7, i, f"l{i}") for i in range(1, 40)] + [(7, 5, "l5"), (8, 1, None), (9, 1, "x")],
                                  "evento_id long, seq_detalhe int, descricao string")
    events = spark.createDataFrame([(7, 1, 1130), (7, 1, 1130), (8, 1, 1130), (9, 2, 1100)],
                                   "evento_id long, sinistro_id long, evento_bb_id long")
    got = {r.evento_id: r.texto for r in request_text(lines, events, chunk_lines=4).collect()}
    assert got == {7: "".join(f" l{i}" for i in range(1, 40))}
