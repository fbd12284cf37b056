"""Typed loads of batches that were landed as text, by a mapping kept in configuration."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table

#: What a value of a type looks like. Casts alone would take more, such as 1e5 or a year for a time.
PATTERNS = {
    "bigint": r"^[+-]?[0-9]+$", "int": r"^[+-]?[0-9]+$", "decimal": r"^[+-]?[0-9]+(\.[0-9]+)?$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$",
}


class MappedColumn(NamedTuple):
    source: str
    target: str
    type: str

    def converted(self) -> Column:
        """The typed value; null where the text is none of that type."""
        if self.type == "string":
            return F.col(self.source)
        text = F.regexp_replace(F.col(self.source), r"^\s+|\s+$", "")
        return F.when(text.rlike(PATTERNS[self.type.split("(")[0]]), text.try_cast(self.type))

    def is_rejected(self) -> Column:
        return F.lit(False) if self.type == "string" else self.converted().isNull() & F.col(self.source).rlike(r"\S")


def read_mapping(text: str) -> list[MappedColumn]:
    """A mapping from its JSON text: a list of objects with ``source``, ``target`` and ``type``."""
    return [MappedColumn(**column) for column in json.loads(text)]


def typed_load(landed: DataFrame, mapping: Sequence[MappedColumn], rejects_path: str) -> DataFrame:
    """One typed row per landed row, with the names of the columns whose text didn't convert in
    ``invalidos``. Such values become null and are written to ``rejects_path`` as rows of
    ``row`` (a number), ``column`` and ``landed`` (the text). Strings stay as they are; around
    other values white space doesn't count, and blank text is null."""
    rejected = F.filter(F.array(*[F.when(m.is_rejected(), F.struct(F.lit(m.target).alias("column"), F.col(m.source).alias("landed")))
                                  for m in mapping]), lambda r: r.isNotNull())
    rows = stage_table(landed.select(F.monotonically_increasing_id().alias("_row"), *[m.converted().alias(m.target) for m in mapping],
                                     rejected.alias("_rejected")), scratch_path(landed.sparkSession, "typed-load"))
    rows.select(F.col("_row").alias("row"), F.inline("_rejected")).write.parquet(rejects_path)
    return rows.select(*[m.target for m in mapping], F.col("_rejected.column").alias("invalidos"))
