"""Table extracts: a filtered, change-tagged, sorted snapshot written as one dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.sources.lake import drop_technical

FORMATS = ("parquet", "csv")


def tag_change(df: DataFrame, op: str, as_of) -> DataFrame:
    """Add the change tag: ``'-'`` adds nothing, ``'U'`` adds ``op`` and stamps
    ``data_exportacao`` with the export time, any other tag adds ``op`` only."""
    if op == "-":
        return df
    cols = {"op": F.lit(op)}
    if op == "U":
        cols["data_exportacao"] = F.lit(as_of).cast("timestamp_ntz")
    return df.withColumns(cols)


def table_extract(df: DataFrame, condition: Column | None, op: str, as_of, sort_by: Sequence[str],
                  path: str, fmt: str = "parquet", columns: Sequence[str] | None = None,
                  single_file: bool = False) -> None:
    """Filter, drop technical columns, tag, project and sort, then overwrite ``path``.
    The sort is a range-partitioned ``orderBy``, so part files are written in key
    order without funnelling the table through one task; ``single_file`` (for small
    extracts a consumer needs as one file) coalesces the sorted result into one task.
    Unknown formats raise."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {FORMATS}")
    out = df if condition is None else df.filter(condition)
    out = tag_change(drop_technical(out), op, as_of)
    if columns is not None:
        out = out.select(*columns)
    ordered = out.orderBy(*sort_by)
    if single_file:
        ordered = ordered.coalesce(1)
    writer = ordered.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").option("sep", "§").option("escape", '"') \
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    else:
        writer.parquet(path)
