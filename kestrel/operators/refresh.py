"""Incremental refresh and change-index numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kestrel.operators.sequence import number_within


def incremental_refresh(previous: DataFrame, rebuilt: DataFrame, changed: DataFrame,
                        keys: Sequence[str]) -> DataFrame:
    """Previous rows of unchanged keys plus the rebuilt rows: ``previous`` anti-joined on
    the changed keys, then the rows rebuilt for them (those keys only)."""
    k = list(keys)
    changed_keys = changed.select(*k).distinct()
    kept = previous.join(changed_keys, k, "left_anti")
    fresh = rebuilt.join(changed_keys, k, "left_semi")
    return kept.unionByName(fresh)


def change_index(df: DataFrame, keys: Sequence[str], group: str, name: str = "indice") -> DataFrame:
    """Index within each key that advances whenever ``group`` changes (in ascending
    ``group`` order), from 0: the dense rank of ``group`` minus one. The distinct (key, group)
    pairs are numbered over ranges, so that a key with very many groups spans several tasks."""
    k = list(keys)
    ranked = number_within(df.select(*k, group).distinct(), k, [group], name=name, start=0)
    return df.join(ranked, k + [group], "inner")
