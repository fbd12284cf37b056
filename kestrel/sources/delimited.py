"""Delimited text exports and their audit.

Export: one record per row, fields joined by a separator (``§`` by default). A field
holding the separator, a double quote, CR or LF is quoted with inner quotes doubled;
an empty string is written as ``""`` and a null as nothing. Records may span lines.

Audit: records are rebuilt across quoted line breaks (:mod:`kestrel.sources.text_blocks`) and
judged by their number of fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.text_blocks import text_records

SEPARATOR = "§"


def quote_field(col: Column, sep: str = SEPARATOR, data_type: str = "string") -> Column:
    """Text of one field: raw, or quoted with doubled inner quotes when it holds the
    separator, a quote, CR or LF; ``""`` for an empty string, nothing for null.
    Timestamps are written to the second, dates as ``yyyy-MM-dd``."""
    if data_type.startswith("timestamp"):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif data_type == "date":
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    needs = (F.instr(text, sep) > 0) | (F.instr(text, '"') > 0) | (F.instr(text, "\r") > 0) \
        | (F.instr(text, "\n") > 0) | (text == F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def delimited_records(df: DataFrame, columns: Sequence[str], sep: str = SEPARATOR,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Add ``record``: the delimited text of ``columns``; ``keep`` columns are carried."""
    types = dict(df.dtypes)
    record = F.concat_ws(sep, *[quote_field(F.col(c), sep, types[c]) for c in columns])
    return df.select(*keep, record.alias("record"))


def delimited_export(df: DataFrame, columns: Sequence[str], path: str, sep: str = SEPARATOR,
                     mode: str = "overwrite", compression: str | None = None) -> None:
    """Write the records as UTF-8 text files (no header)."""
    writer = delimited_records(df, columns, sep).write.mode(mode).option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_delimited(spark: SparkSession, path: str, schema, sep: str = SEPARATOR) -> DataFrame:
    """Parse records written by :func:`delimited_export` back into typed rows."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").option("nullValue", None)
            .option("emptyValue", "").option("lineSep", "\n").option("encoding", "UTF-8").csv(path))


def csv_width_audit(spark: SparkSession, path: str, width: int, sep: str = SEPARATOR, one_text: bool = False) -> DataFrame:
    """Records whose field count is not ``width``, by their last line; ``unclosed`` tells whether a
    quote is still open at the end of the text."""
    recs = text_records(spark, path, sep, one_text)
    return recs.filter(F.col("fields") != F.lit(width)).select("file", "last_line", "fields", "unclosed")


def csv_audit_summary(spark: SparkSession, path: str, width: int, sep: str = SEPARATOR, one_text: bool = False) -> DataFrame:
    """One row: physical lines read, records rebuilt and broken records, which are those of
    another width and one that is left unclosed."""
    recs = text_records(spark, path, sep, one_text)
    return recs.agg(
        F.coalesce(F.sum(F.col("last_line") - F.col("first_line") + 1), F.lit(0)).cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if((F.col("fields") != F.lit(width)) | F.col("unclosed")).cast("bigint").alias("broken"))
