"""Manifest-driven views and ordered SQL stages.

A manifest names, per table, its primary key and the columns to expose (empty: all).
:func:`manifest_scan` registers one temporary view per table with a version rank
(``linha``: 1 is the newest export of a key), so SQL stages can filter ``linha = 1``.
:func:`sql_stages` runs named SQL statements in lexical name order, each becoming a view
for the next; Spark parses and plans every statement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table


@dataclass(frozen=True)
class TableSpec:
    pk: tuple[str, ...]
    columns: tuple[str, ...] = field(default=())
    source: str | None = None  # "<schema>.<table>" overrides the default table name


def manifest_scan(spark: SparkSession, base: str, manifest: Mapping[str, TableSpec],
                  version: str = "data_exportacao", rank_name: str = "linha") -> dict[str, DataFrame]:
    """Register each manifest table as a view with its declared (de-duplicated) columns,
    or all columns, plus the version rank; returns the frames by view name. The rank is
    a window per primary key, which Catalyst turns into a per-key top-1 when a later
    stage keeps only rank 1."""
    out = {}
    for name, spec in manifest.items():
        table = (spec.source or name).split(".")[-1]
        df = read_table(spark, base, table)
        cols = list(dict.fromkeys(spec.columns)) if spec.columns else list(df.columns)
        for c in list(spec.pk) + [version]:
            if c not in cols and c in df.columns:
                cols.append(c)
        others = [c for c in df.columns if c not in spec.pk and c != version]
        order = [F.col(version).desc()] + [F.col(c).desc_nulls_last() for c in others]
        ranked = df.select(*cols, *[c for c in others if c not in cols]).withColumn(
            rank_name, F.row_number().over(Window.partitionBy(*spec.pk).orderBy(*order))).select(*cols, rank_name)
        ranked.createOrReplaceTempView(name)
        out[name] = ranked
    return out


def sql_stages(spark: SparkSession, stages: Mapping[str, str]) -> DataFrame:
    """Run ``stages`` (view name -> SQL) in lexical name order ("10" sorts before "2"),
    registering each result as a view; returns the last."""
    result = None
    for name in sorted(stages):
        result = spark.sql(stages[name])
        result.createOrReplaceTempView(name)
    if result is None:
        raise ValueError("no SQL stages given")
    return result


def restrict_to_keys(df: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Semi join at the root: only rows whose ``columns`` appear in ``keys``."""
    return df.join(keys.select(*columns).distinct(), list(columns), "left_semi")
