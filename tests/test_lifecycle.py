"""Hand-made event logs and catalogues for the lifecycle and change-propagation jobs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel import jobs
from kestrel.plans import change_feed as cf
from kestrel.plans import milestones as ms
from kestrel.sources import keysets as ks
from kestrel.sources.tables import Tables

EV = "evento_id long, sinistro_id long, evento_bb_id long, dt_evento timestamp_ntz, num_recibo long"
PAY = ("acerto_id long, sinistro_id long, num_recibo long, situacao_op string, item_val_estimativa int, "
       "val_acerto decimal(18,2), val_correcao decimal(18,2), dt_recebimento_cliente timestamp_ntz, voucher_id long")
INSP = "sinistro_id long, dt_pedido_vistoria timestamp_ntz, dt_parecer_vistoria timestamp_ntz"


def d(day, hour=0):
    return dt.datetime(2022, 3, day, hour)


@pytest.fixture(scope="module")
def log(spark):
    events = spark.createDataFrame([
        # claim 1: one fulfilment answers two requests; a copy of the second request
        (10, 1, 1100, d(1), None), (11, 1, 1130, d(2), None), (14, 1, 1130, d(3), None),
        (14, 1, 1130, d(3), None), (15, 1, 1201, d(5), None), (16, 1, 1110, d(4), None),
        # claim 2: reversal recorded before its payment; a payment without receipt
        (20, 2, 1100, d(1), None), (21, 2, 1154, d(2), 77), (22, 2, 1152, d(3), 77),
        (23, 2, 1152, d(3), None), (24, 2, 1152, d(4), 78),
        # claim 3: paid and denied; re-analysis on the inspection request's own day
        (30, 3, 1100, d(1), None), (31, 3, 1152, d(2), 90), (32, 3, 1190, d(6, 20), None),
        (33, 3, 1140, d(9), None),
        # claim 4: late-inserted notice with an earlier date; documents after the first notice
        (40, 4, 1100, d(8), None), (41, 4, 1110, d(9), None), (42, 4, 1110, d(7), None),
    ], EV)
    payments = spark.createDataFrame([
        (1, 2, 77, "a", 1, 10, 1, d(3), 5), (2, 2, 78, "a", 1, 10, None, d(4), 5),
        (3, 3, 90, "a", 1, 12, 0, d(2, 15), 6), (4, 3, 90, "A", 1, 99, 0, d(2), 6),
    ], PAY.replace("decimal(18,2)", "int")).selectExpr(
        "acerto_id", "sinistro_id", "num_recibo", "situacao_op", "item_val_estimativa",
        "cast(val_acerto as decimal(18,2)) val_acerto", "cast(val_correcao as decimal(18,2)) val_correcao",
        "dt_recebimento_cliente", "voucher_id")
    inspections = spark.createDataFrame([
        (3, d(6, 8), None), (3, d(6, 8), d(7)), (3, d(1), d(2)),
        (2, d(2), None),
    ], INSP)
    return events, payments, inspections


def test_first_notice_and_fulfilment(log):
    events, _, _ = log
    s = ms.event_summary(events)
    first = {r.sinistro_id: r.evento_id for r in ms.first_notice(s).collect()}
    assert first == {1: 10, 2: 20, 3: 30, 4: 40}
    f = {r.sinistro_id: (r.after_receipt, r.after_requests) for r in ms.fulfilment_days(events, s).collect()}
    assert f[1] == (None, dt.date(2022, 3, 4))
    assert f[4] == (dt.date(2022, 3, 7), None)


def test_effective_payments_reversal_and_null_receipt(log):
    events, payments, _ = log
    s = ms.event_summary(events)
    eff = {(r.evento_id, r.acerto_id): (str(r.val_pago), r.data_efetivacao)
           for r in ms.effective_payments(events, payments, s).collect()}
    assert (22, 1) not in eff and (24, 2) in eff
    assert eff[(24, 2)] == ("10.00", dt.date(2022, 3, 4))
    assert (31, 3) not in eff  # superseded by the later re-analysis


def test_inspections_judged_by_day(log):
    events, payments, inspections = log
    s = ms.event_summary(events)
    insp = ms.inspection_summary(inspections)
    req = {r.sinistro_id: r.data_evento for r in ms.inspection_requested(insp, s).collect()}
    comp = {r.sinistro_id: r.data_evento for r in ms.inspection_completed(insp, s).collect()}
    assert req[3] == dt.date(2022, 3, 6) and comp[3] == dt.date(2022, 3, 7)
    parts = ms.milestone_parts(events.sparkSession.createDataFrame([(3, "2")], "sinistro_id long, situacao string"),
                               events, payments, inspections)
    waived = {r.sinistro_id: r.data_evento for r in parts.waived.collect()}
    assert waived == {3: dt.date(2022, 3, 9), 2: dt.date(2022, 3, 4)}
    assert [(r.sinistro_id, r.data_evento, r.quantidade) for r in parts.closed.collect()] == [(3, dt.date(2022, 3, 9), 1)]


CAT = {
    "plan": ("plano_assistencia_id long, dt_inicio_vigencia timestamp_ntz, data_exportacao timestamp_ntz",
             [(1000, d(1), d(1)), (2000, d(1), d(1)), (3000, d(1), d(1))]),
    "plan_service": ("plano_assistencia_id long, servico_id long, dt_inicio_vigencia timestamp_ntz, data_exportacao timestamp_ntz",
                     [(1000, 100, d(1), d(1)), (2000, 200, d(1), d(1)), (3000, 300, d(1), d(1))]),
    "service": ("servico_id long, data_exportacao timestamp_ntz", [(100, d(1)), (200, d(1)), (300, d(1))]),
    "question": ("pergunta_id long, servico_id long, data_exportacao timestamp_ntz",
                 [(10, 100, d(1)), (20, 200, d(1)), (30, 999, d(1))]),
    "answer": ("resposta_id long, pergunta_id long, data_exportacao timestamp_ntz",
               [(1, 10, d(1)), (1, 20, d(20)), (3, 30, d(20))]),
}


@pytest.fixture(scope="module")
def catalogue(spark):
    base = tempfile.mkdtemp(prefix="kestrel-cat-")
    for name, (schema, rows) in CAT.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_moved_child_refreshes_both_parents_and_broken_chain_ends(spark, catalogue):
    t = {name: spark.read.parquet(os.path.join(catalogue, f"{name}.parquet")) for name in CAT}
    roots = {r[0] for r in cf.changed_roots(cf.CATALOGUE, t, d(10), d(25)).collect()}
    assert roots == {1000, 2000}
    keys = cf.changed_key_files(cf.CATALOGUE, t, d(10), d(25))
    assert {r[0] for r in cf.roots_from_key_files(cf.CATALOGUE, t, keys).collect()} == roots


def test_cycle_is_rejected():
    m = cf.Manifest(tables={"a": ("x",), "b": ("y",)},
                    links=(cf.Link("a", "y", "b", "y"), cf.Link("b", "x", "a", "x")), root_key="x")
    with pytest.raises(ValueError):
        m.walk_order()


def test_watermark_rerun_and_missing_table(spark, catalogue):
    state = os.path.join(tempfile.mkdtemp(prefix="kestrel-wm-"), "state")
    keys = os.path.join(os.path.dirname(state), "keys")
    first = jobs.advance_watermark(spark, catalogue, state, keys, d(25))
    assert [(r.entity, r.data_exportacao) for r in first.collect()] == [("plan", d(25))]
    assert ks.key_set_scan(spark, keys, ks.key_schema("plano_assistencia_id")).count() == 3
    second = jobs.advance_watermark(spark, catalogue, state, keys, d(25))
    assert [(r.entity, r.data_exportacao) for r in second.collect()] == [("plan", d(25))]
    assert ks.key_set_scan(spark, keys, ks.key_schema("plano_assistencia_id")).count() == 0
    empty = tempfile.mkdtemp(prefix="kestrel-missing-")
    with pytest.raises(FileNotFoundError):
        jobs.advance_watermark(spark, empty, state, keys, d(26))
    assert [r.data_exportacao for r in ks.read_marks(spark, state).collect()] == [d(25)]


def test_missing_key_folder_means_nothing_to_do(spark, catalogue):
    out = os.path.join(tempfile.mkdtemp(prefix="kestrel-keys-"), "roots")
    assert jobs.plans_from_key_folder(spark, catalogue, None, out).count() == 0
    assert jobs.plans_from_key_folder(spark, catalogue, "/nonexistent/keys", out).count() == 0


@pytest.mark.parametrize("some", [False, True])
def test_milestones_are_put_together_without_reading_the_event_log_again(spark, data_root, some):
    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    # Every event comes twice, and once without its claim.
    events = t.claim_event.unionByName(t.claim_event).unionByName(t.claim_event.withColumn("sinistro_id", F.lit(None).cast("long")))
    changed = t.claim.filter("sinistro_id % 3 = 0").select("sinistro_id") if some else None
    rows = jobs.milestones_for(t, events=events, claims_subset=changed)
    assert not any("claim_event" in file for file in rows.inputFiles())
    expected = jobs.claim_milestones(spark, base)
    expected = expected.filter("sinistro_id % 3 = 0") if some else expected
    found = sorted(map(str, rows.collect()))
    assert found and found == sorted(map(str, expected.collect()))
