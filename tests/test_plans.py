"""Physical plans of the main jobs: no Python evaluation, no cartesian or nested-loop
join, no single-partition exchange in the per-claim jobs, and pruned, filtered scans."""

import datetime as dt
import os

import pytest

from kestrel import jobs
from kestrel.plans import change_feed as cf
from kestrel.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["claim_milestones", "effective_payments", "analysis_after_fulfilment",
                                  "claim_timeline", "claim_request_checklist", "claim_kv_indexes",
                                  "plan_documents_flat", "top_plans_with_ties", "case_history"])
def test_no_python_or_cartesian(spark, base, name):
    plan = _plan(getattr(jobs, name)(spark, base))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


@pytest.mark.parametrize("name", ["claim_milestones", "effective_payments", "claim_request_checklist",
                                  "claim_timeline", "case_history"])
def test_claim_jobs_never_gather_to_one_partition(spark, base, name):
    # Spark's runtime bloom filters are built by a fixed-size global aggregate; those are
    # the only single-partition exchanges allowed
    plan = _plan(getattr(jobs, name)(spark, base))
    assert plan.count("Exchange SinglePartition") <= plan.count("partial_bloom_filter_agg")


def test_change_window_reaches_the_scan(spark, base):
    t = Tables(spark, base)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(cf.change_window(t.claim_event, dt.datetime(2022, 10, 1), dt.datetime(2023, 1, 1))
                     .select("sinistro_id").distinct())
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "GreaterThan(data_exportacao" in scan and "LessThanOrEqual(data_exportacao" in scan
    assert "ReadSchema: struct<sinistro_id:bigint,data_exportacao:timestamp_ntz>" in scan


def test_event_summary_is_hash_aggregated(spark, base):
    from kestrel.plans.milestones import event_summary
    plan = _plan(event_summary(Tables(spark, base).claim_event))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
