"""Numbering rows within a group without putting a whole group in one task.

``row_number() over (partition by key order by ...)`` sends every row of a key to one
task; a key holding a third of the table then serialises the job. Here the rows are
range-partitioned on (key, order), which splits a hot key over many partitions. Each
partition numbers its own rows, a small table of per-(partition, key) counts gives
each partition's starting offset (at most one row per partition and key), and the sum
is the global number. Equal (key, order) values always land in the same partition.

Range bounds are sampled when an exchange is planned, so two separately planned uses
of the same range-partitioned frame could disagree on which partition a row is in. The
locally numbered rows are therefore written to a scratch table, which both the counts and
the rows read, so the assignment stays the same when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  name: str = "indice", start: int = 1,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = position of each row inside its ``keys`` group by ascending
    ``order``, counted from ``start``. ``order`` should make rows unique within a key
    (add an id column); rows tied on it get distinct but arbitrary numbers."""
    keys = list(keys)
    order_cols = [_as_col(c) for c in order]
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(num_partitions, *[F.col(k) for k in keys], *order_cols)
    local = ranged.withColumn("_part", F.spark_partition_id())
    local = local.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *keys).orderBy(*order_cols)))
    local = stage_table(local, scratch_path(df.sparkSession, "numbered"))
    counts = local.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = local.join(offsets, on=["_part", *keys], how="inner")
    return (numbered.withColumn(name, (F.col("_local") + F.col("_off") + F.lit(start - 1)).cast("int"))
                    .drop("_part", "_local", "_off"))
