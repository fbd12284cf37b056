"""Plan documents: JSON round trip, alias key, and ordered publishing in batches."""

import os

import sys
import zlib

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from kestrel import jobs
from kestrel.plans import catalogue as cat
from kestrel.sources import kv
from kestrel.sources.tables import Tables


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_plan_documents_round_trip_and_alias(spark, base):
    t = Tables(spark, base)
    docs = cat.plan_documents_flat(t.plan, t.plan_service, t.service, t.question, t.answer)
    pairs = jobs.plan_kv_documents(spark, base, batch_size=7)
    assert pairs.count() == pairs.select("kv_key").distinct().count()
    back = pairs.filter(F.col("kv_key") != "plan-top").select(
        F.from_json("kv_value", cat.PLAN_DOC).alias("d")).select("d.*")
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0
    flagged = docs.filter("planoReferencia").agg(F.min("planoId")).collect()[0][0]
    top = pairs.filter(F.col("kv_key") == "plan-top").collect()
    assert (flagged is None and not top) or (top and f'"planoId":{flagged},' in top[0].kv_value)


def test_exploding_services_returns_current_rows(spark, base):
    docs = jobs.plan_documents_flat(spark, base)
    flat = docs.select("planoId", F.explode("servicos").alias("s")).select("planoId", "s.servicoId")
    current = cat.current_plan_services(spark.read.parquet(os.path.join(base, "plan_service.parquet")))
    services = spark.read.parquet(os.path.join(base, "service.parquet")).select("servico_id").distinct()
    plans = docs.select(F.col("planoId").alias("plano_assistencia_id"))
    expected = (current.join(services, "servico_id", "left_semi").join(plans, "plano_assistencia_id", "left_semi")
                .select(F.col("plano_assistencia_id").alias("planoId"), F.col("servico_id").alias("servicoId")))
    assert flat.exceptAll(expected).count() == 0 and expected.exceptAll(flat).count() == 0


class Refusing:
    """A made-up store that rejects every mutation, for the failure path."""

    def transaction(self, batch):
        return ["ERR"] * len(batch)

    def close(self):
        pass


def refusing():
    return Refusing()


def test_false_is_no_success():
    with pytest.raises(kv.StoreReplyError):
        kv._send(type("Store", (), {"transaction": lambda self, batch: [False]})(), [{"op": "SET", "kv_key": "k"}])


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_publish_batches_and_fails_on_error_reply(spark):
    rows = [(f"k{i % 5}", "HSET", f"f{i}", str(i), i) for i in range(23)]
    df = spark.createDataFrame(rows, "kv_key string, op string, field string, value string, seq long")
    kv.publish(df, kv.DryRun, batch_size=4, num_partitions=2)
    batches = spark.sparkContext.accumulator(0)

    class Counting(kv.DryRun):
        def transaction(self, batch):
            assert len(batch) <= 4 and [m["seq"] for m in batch if m["kv_key"] == batch[0]["kv_key"]]
            batches.add(len(batch))
            return [True] * len(batch)
    kv.publish(df, Counting, batch_size=4, num_partitions=2)
    assert batches.value == 23
    with pytest.raises(Exception) as failure:
        kv.publish(df, refusing, batch_size=4, num_partitions=2)
    assert "store replied 'ERR'" in str(failure.value)


def test_every_mutation_is_sent_once(spark, base):
    transactions, mutations = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    digests = spark.sparkContext.accumulator(0)

    class Counting(kv.DryRun):
        def transaction(self, batch):
            transactions.add(1)
            mutations.add(len(batch))
            digests.add(sum(zlib.crc32(repr([m[c] for c in kv.MUTATION_COLUMNS]).encode()) for m in batch))
            return super().transaction(batch)

    stored = jobs.kv_publish(spark, base, batch_size=50, client_factory=Counting).select(*kv.MUTATION_COLUMNS).collect()
    assert mutations.value == len(stored) > 50 and transactions.value >= len(stored) / 50
    assert digests.value == sum(zlib.crc32(repr(list(m)).encode()) for m in stored)
    before = transactions.value
    kv.publish(spark.createDataFrame(stored[:23], "kv_key string, op string, field string, value string, seq long"),
               Counting, batch_size=4, num_partitions=1)
    assert transactions.value - before == 6 and mutations.value == len(stored) + 23


def test_categorised_documents_group_by_category_on_id_and_start(spark, base):
    from kestrel.plans.catalogue import current_plans
    docs = jobs.plan_documents_categorised(spark, base)
    assert docs.filter(F.size("categorias") == 0).count() == 0
    flat = docs.select("planoId", F.explode("categorias").alias("c")).select(
        "planoId", F.col("c.nome").alias("cat"), F.explode("c.servicos").alias("s"))
    plans = current_plans(spark.read.parquet(os.path.join(base, "plan.parquet")))
    current = cat.current_plan_services(spark.read.parquet(os.path.join(base, "plan_service.parquet")))
    services = spark.read.parquet(os.path.join(base, "service.parquet")).select("servico_id").distinct()
    names = cat.names_of(spark.read.parquet(os.path.join(base, "code_name.parquet")), "service_category", "categoria_servico_id", "cat")
    expected = (current.join(names, "categoria_servico_id")
                .join(services, "servico_id", "left_semi")
                .join(plans.select("plano_assistencia_id", "dt_inicio_vigencia"),
                      ["plano_assistencia_id", "dt_inicio_vigencia"], "left_semi")
                .select(F.col("plano_assistencia_id").alias("planoId"),
                        "cat", F.col("servico_id").alias("servicoId")))
    got = flat.select("planoId", "cat", F.col("s.servicoId").alias("servicoId"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("since", ["2020-06-01", "2021-09-01", "2022-12-15"])
def test_incremental_documents_equal_full_rebuild(spark, data_root, since):
    import datetime as dt
    base = os.path.join(data_root, "sf0.01")
    inc = jobs.plan_documents_incremental(spark, base, since=dt.datetime.fromisoformat(since))
    full = jobs.plan_documents_flat(spark, base)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_sql_pack_builds_the_same_documents(spark, base):
    pack = jobs.plan_documents_sql_pack(spark, base)
    flat = jobs.plan_documents_flat(spark, base)
    assert pack.exceptAll(flat).count() == 0 and flat.exceptAll(pack).count() == 0


def test_hash_and_set_changes(spark):
    stored = spark.createDataFrame([("h", "a", "1"), ("h", "b", "2"), ("h", "list.[3]", "x")],
                                   "kv_key string, field string, value string")
    current = spark.createDataFrame([("h", "a", "1"), ("h", "b", "3"), ("h", "c", "4")],
                                    "kv_key string, field string, value string")
    got = sorted((r.op, r.field, r.value) for r in kv.hash_changes(stored, current).collect())
    assert got == [("HDEL", "list.[3]", None), ("HSET", "b", "3"), ("HSET", "c", "4")]
    old = spark.createDataFrame([("s", "1"), ("s", "2")], "kv_key string, member string")
    new = spark.createDataFrame([("s", "2"), ("s", "3"), ("s", "3")], "kv_key string, member string")
    assert sorted((r.op, r.value) for r in kv.set_changes(old, new).collect()) == [("SADD", "3"), ("SREM", "1")]
