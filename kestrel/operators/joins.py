"""Join patterns of the lifecycle rules, written as aggregates plus equi-joins so that
no correlated subquery turns into a per-row scan or a quadratic self-join.

Each reduces the "other" side to one row per key (a maximum, a flag) before joining,
so a key with many events costs one aggregate row, and the join is one-to-one or
many-to-one on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.versions import rows_at_group_max
from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, spread_by: str, how: str = "inner",
                parts: int = 16) -> DataFrame:
    """Join many rows per ``key`` to one row per key. Each key's rows are dealt by ``spread_by``
    over ``parts`` groups, and the row of ``per_key`` goes to each of them, so a key with a large
    share of all rows does not meet in one task, also when a grouping by the key follows. Both
    sides are shuffled: Spark estimates the size of ``per_key`` without the repeats, and would
    broadcast tables many times larger than its threshold."""
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    repeated = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated.hint("merge"), [key, "_part"], how).drop("_part")


def anti_later(df: DataFrame, events: DataFrame, keys: str | Sequence[str], order: str,
               codes: Sequence[int], code_col: str = "evento_bb_id",
               event_order: Column | None = None) -> DataFrame:
    """Keep rows of ``df`` with no event of ``codes`` strictly later (by ``order``) for
    the same key: ``NOT EXISTS (later event)`` as a left join to the per-key maximum.
    ``event_order`` (default: the events' ``order`` column) lets the comparison run on
    another scale, such as calendar days."""
    k = _keys(keys)
    value = event_order if event_order is not None else F.col(order)
    latest = (events.filter(F.col(code_col).isin(*codes)).groupBy(*k)
              .agg(F.max(value).alias("_later")))
    joined = df.join(latest, k, "left")
    return joined.filter(F.col("_later").isNull() | (F.col("_later") <= F.col(order))).drop("_later")


def exists_later_flag(df: DataFrame, events: DataFrame, keys: str | Sequence[str], order: str,
                      codes: Sequence[int], name: str, code_col: str = "evento_bb_id") -> DataFrame:
    """Add ``name``: whether the key has an event of ``codes`` after this row's ``order``
    (the correlated ``count(...) > 0`` in a CASE), from the per-key maximum."""
    k = _keys(keys)
    latest = events.filter(F.col(code_col).isin(*codes)).groupBy(*k).agg(F.max(order).alias("_last"))
    return (df.join(latest, k, "left")
              .withColumn(name, F.coalesce(F.col("_last") > F.col(order), F.lit(False))).drop("_last"))


def current_version_join(df: DataFrame, dim: DataFrame, keys: str | Sequence[str], start: str,
                         end: str) -> DataFrame:
    """Left lookup of the open row (null ``end``) with the greatest ``start`` per key;
    rows tied on that start all match (ties multiply rows, as the lookup would)."""
    k = _keys(keys)
    open_rows = dim.filter(F.col(end).isNull())
    return df.join(rows_at_group_max(open_rows, k, start), k, "left")


def valid_at_join(facts: DataFrame, periods: DataFrame, keys: str | Sequence[str], start: str, end: str,
                  as_of: Column) -> DataFrame:
    """Facts joined to the period valid at ``as_of``: ``start <= as_of < end + 1 day``;
    a null end is not valid. The range test filters the periods before the equi-join."""
    k = _keys(keys)
    valid = periods.filter((F.col(start) <= as_of) & (F.col(end) + F.expr("INTERVAL 1 DAY") > as_of))
    return facts.join(valid, k, "inner")


def followed_by(first: DataFrame, then: DataFrame, keys: str | Sequence[str], order: str,
                value: str, name: str, num_partitions: int | None = None) -> DataFrame:
    """Per row of ``first``: the minimum ``value`` among rows of ``then`` with the same
    key and a strictly greater ``order`` (null when there is none).

    No pairs are formed. Both inputs are unioned and range-partitioned on (key, order
    descending), so a key with a very large share of the rows spans many partitions;
    each partition keeps a running minimum of the ``then`` values seen so far (rows of
    greater order), and a small per-(partition, key) table supplies the minimum of all
    earlier partitions. The cost is linear in the input; the rows of ``first`` travel
    through the scan whole, so nothing is joined back by a generated id. The partitioned
    rows are written to a scratch table so that both uses read one assignment of rows to partitions."""
    k = _keys(keys)
    if num_partitions is None:
        num_partitions = int(first.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_type = first.select(F.struct(*[F.col(c) for c in first.columns]).alias("_row")).schema["_row"].dataType
    marked = first.select(*k, F.col(order).alias("_o"), F.lit(True).alias("_first"),
                          F.struct(*[F.col(c) for c in first.columns]).alias("_row"),
                          F.lit(None).cast(then.schema[value].dataType).alias("_v"))
    others = then.select(*k, F.col(order).alias("_o"), F.lit(False).alias("_first"),
                         F.lit(None).cast(row_type).alias("_row"), F.col(value).alias("_v"))
    scan_order = [F.col("_o").desc(), F.col("_first").desc()]
    ranged = marked.unionByName(others).repartitionByRange(num_partitions, *[F.col(c) for c in k], *scan_order)
    local = ranged.withColumn("_part", F.spark_partition_id())
    before = Window.partitionBy("_part", *k).orderBy(*scan_order).rowsBetween(Window.unboundedPreceding, -1)
    local = stage_table(local.withColumn("_lmin", F.min("_v").over(before)), scratch_path(first.sparkSession, "followed"))
    part_min = local.groupBy("_part", *k).agg(F.min("_v").alias("_pmin"))
    earlier = Window.partitionBy(*k).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_min.select("_part", *k, F.min("_pmin").over(earlier).alias("_omin"))
    return (local.filter(F.col("_first")).join(offsets, ["_part", *k], "inner")
            .select("_row.*", F.least(F.col("_lmin"), F.col("_omin")).alias(name)))
