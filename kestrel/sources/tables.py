"""Named Parquet tables under one base folder (``<base>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table. Parquet keeps its own schema; Catalyst prunes columns and pushes
    filters into the scan, so callers select and filter after this call."""
    return spark.read.parquet(table_path(base, name))


def parquet_scan(spark: SparkSession, *paths: str, merge_schema: bool = False) -> DataFrame:
    """Read a glob, file or folder of Parquet; ``merge_schema`` for multi-file batches whose
    files disagree on columns."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(*paths)


class Tables:
    """Accessor: ``Tables(spark, base).claim_event`` reads ``claim_event.parquet`` once
    (the file listing and footer schema are resolved on first use and reused)."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables, but with ``frames`` in place of those of their names."""
        other = Tables(self.spark, self.base)
        other._frames = {**self._frames, **frames}
        return other
