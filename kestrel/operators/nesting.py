"""Nesting children into ordered arrays of structs.

Arrays are ordered by an explicit key: the sort fields are carried in front of the
payload, the collected list is sorted, then the sort fields are dropped with
``transform``. ``collect_list`` needs the whole array of one parent in one task; that
array is the parent's document and is bounded by what one document may hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_children(df: DataFrame, keys: Sequence[str], fields: dict[str, Column | str],
                  order: Sequence[str], name: str) -> DataFrame:
    """Group ``df`` by ``keys``; ``name`` = array of ``struct(fields)`` sorted by ``order``
    (columns of ``df``, ascending, nulls first)."""
    sort_cols = [F.col(c).alias(f"_s{i}") for i, c in enumerate(order)]
    payload = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])
    packed = F.struct(*sort_cols, payload.alias("_v"))
    return (df.groupBy(*keys)
              .agg(F.sort_array(F.collect_list(packed)).alias("_arr"))
              .select(*keys, F.transform("_arr", lambda x: x["_v"]).alias(name)))


def nest_global(values: DataFrame, column: str, name: str) -> DataFrame:
    """Ungrouped collect of the distinct values of one column into one ascending array.
    Values are de-duplicated in a distributed step first, so the single final task holds
    one entry per distinct value. No input rows still gives one row, with an empty array."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return distinct.agg(F.sort_array(F.collect_list(column)).alias(name))
