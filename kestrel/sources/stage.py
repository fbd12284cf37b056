"""Stage tables: materialise a result once so that later queries read it instead of
recomputing its lineage (and so that a lost executor does not force a recompute)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def parquet_snapshot_sink(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Overwrite a Parquet dataset with ``df``."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def stage_table(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and return the re-read table.
    ``path`` should be on shared storage (below ``spark.checkpoint.dir`` on a cluster)."""
    parquet_snapshot_sink(df, path, compression)
    return df.sparkSession.read.parquet(path)
