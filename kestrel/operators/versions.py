"""Change-log snapshots.

A change-log table holds many exported versions per source key. The current state of
a key is its newest version. Picking it is written as a grouped ``max`` over a struct
whose first field is the version column and whose remaining fields are the tiebreak
columns: struct order compares field by field and puts nulls first, so ``max`` yields
"greatest first, nulls last" on every field. Being an aggregate, it combines map-side
before the shuffle, so a key with a third of all rows still moves one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "_latest"


def latest_version(df: DataFrame, keys: Sequence[str], version: str = "data_exportacao",
                   tiebreak: Sequence[str] | None = None,
                   apply_deletes: bool = False, op_col: str = "op",
                   delete_code: str = "D") -> DataFrame:
    """One row per key: the version with the greatest ``version``; ties broken by
    ``tiebreak`` (default: the remaining columns in table order), greatest first with
    nulls last. Identical repeated rows collapse to one.

    With ``apply_deletes`` a key whose newest version carries ``op == delete_code``
    (exact match; a null op is not a delete) is dropped. Any other filter belongs after
    this call, or an older version could resurface.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if tiebreak is None:
        tiebreak = [c for c in others if c != version]
    order = [version] + [c for c in tiebreak if c != version]
    payload = order + [c for c in others if c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in payload])).alias(_PICK))
    out = picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in payload]).select(*df.columns)
    if apply_deletes:
        out = out.filter(~F.coalesce(F.col(op_col) == F.lit(delete_code), F.lit(False)))
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the single row that is greatest on ``order`` (then on the remaining
    columns), e.g. the newest start date of a plan."""
    return latest_version(df, keys, version=order[0], tiebreak=list(order[1:]) or None)


def rows_at_group_max(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Correlated ``order = (SELECT max(order) ...)``: every row at its key's maximum,
    ties kept. Written as an aggregate joined back on (keys, max) so that no window has
    to hold a whole key's rows in one task."""
    keys = list(keys)
    tops = df.groupBy(*keys).agg(F.max(order).alias("_top"))
    joined = df.join(tops, on=keys, how="inner")
    return joined.filter(F.col(order) == F.col("_top")).drop("_top")
