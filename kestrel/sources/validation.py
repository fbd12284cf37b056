"""Validation of a copied table against its source by the keys on either side."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.sources.delimited import delimited_export
from kestrel.sources.stage import stage_table

REPORT = ["tabela", "origem", "lake", "faltantes", "confere"]


def compare_keys(name: str, source: DataFrame, copy: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, also for empty tables: distinct keys in ``source`` and in ``copy``, those that the
    copy lacks, and whether there are none. Both sides meet in one grouping, which versions
    and repeated rows of a key enter once per task."""
    sides = source.select(*keys, F.lit(True).alias("in_source"), F.lit(False).alias("in_copy")).unionByName(
        copy.select(*keys, F.lit(False).alias("in_source"), F.lit(True).alias("in_copy")))
    found = sides.groupBy(*keys).agg(F.max("in_source").alias("in_source"), F.max("in_copy").alias("in_copy"))
    missing = F.count_if(F.col("in_source") & ~F.col("in_copy"))
    return found.agg(F.count_if("in_source").alias("origem"), F.count_if("in_copy").alias("lake"), missing.alias("faltantes"),
                     (missing == 0).alias("confere")).select(F.lit(name).alias("tabela"), "*")


def validate_copies(sources: Mapping[str, DataFrame], copies: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]],
                    report_path: str) -> DataFrame:
    """A row of :func:`compare_keys` per table, also written to ``report_path`` as delimited text."""
    rows = reduce(DataFrame.unionByName, (compare_keys(name, sources[name], copies[name], keys[name]) for name in keys))
    report = stage_table(rows, scratch_path(rows.sparkSession, "validation"))
    delimited_export(report.coalesce(1), REPORT, report_path)
    return report
