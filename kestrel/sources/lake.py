"""Landing files into the append-only lake.

A landed batch is normalised (unsigned bytes widened, binary text decoded, technical
columns dropped, a change tag added when absent, a year/month partition derived) and
appended under ``<lake>/<db>/<table>`` partitioned by ``ano`` and ``mes``. Batches are
recorded in a processed-batch log after their append commits, so re-running an ingest
adds nothing. Every step is a projection, so the same functions serve batch reads and
file streams.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.keysets import key_set_scan
from kestrel.sources.tables import parquet_scan

PARTITION_SOURCES = ("dt_inclusao", "dat_inclus", "data_exportacao")
TECHNICAL_COLUMNS = ("lock",)
LOG_SCHEMA = T.StructType([T.StructField("batch", T.StringType()),
                           T.StructField("lake_path", T.StringType())])


def _find(df: DataFrame, name: str) -> str | None:
    """Column of ``df`` named ``name`` compared without case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def normalize_types(df: DataFrame) -> DataFrame:
    """Widen byte and short integer columns (unsigned bytes land as short) to int and
    decode binary columns as UTF-8 text; invalid UTF-8 becomes null."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ByteType, T.ShortType)):
            c = c.cast("int")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.try_validate_utf8(c.cast("string"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def clean_name(name: str) -> str:
    """Fold accents, turn spaces into ``_`` and drop every other symbol."""
    folded = unicodedata.normalize("NFKD", name)
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch))
    folded = folded.replace(" ", "_")
    return re.sub(r"[^A-Za-z0-9_]", "", folded)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename columns with :func:`clean_name`; two columns that clean to the same name
    (compared without case) raise instead of silently colliding."""
    names = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if not new:
            raise ValueError(f"column {old!r} has no usable characters")
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {old!r} both clean to {new!r}")
        seen[new.lower()] = old
    return df.toDF(*names)


def drop_technical(df: DataFrame, names: Sequence[str] = TECHNICAL_COLUMNS) -> DataFrame:
    """Drop technical columns such as ``lock`` when present (names without case)."""
    present = [c for c in df.columns if c.lower() in {n.lower() for n in names}]
    return df.drop(*present) if present else df


def default_columns(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add each absent column (compared without case) as a constant; present columns,
    such as a lower-case ``op``, are kept as they are."""
    missing = {k: F.lit(v) for k, v in defaults.items() if _find(df, k) is None}
    return df.withColumns(missing) if missing else df


def fill_sentinel_date(df: DataFrame, columns: Sequence[str], sentinel: str = "1900-01-01") -> DataFrame:
    """Replace null dates in ``columns`` with a sentinel date."""
    fills = {}
    for name in columns:
        c = _find(df, name)
        if c is not None:
            fills[c] = F.coalesce(F.col(c), F.lit(sentinel).cast(df.schema[c].dataType))
    return df.withColumns(fills) if fills else df


def partition_source(df: DataFrame, candidates: Sequence[str] = PARTITION_SOURCES) -> str | None:
    """The first candidate column that exists in the batch (chosen per table, not per row)."""
    for name in candidates:
        c = _find(df, name)
        if c is not None:
            return c
    return None


def derive_year_month(df: DataFrame, source: str | None) -> DataFrame:
    """``ano`` and ``mes`` from ``source`` (null when it is null or unparsable)."""
    if source is None:
        day = F.lit(None).cast("date")
    else:
        day = F.col(source).try_cast("date") if df.schema[source].dataType == T.StringType() else F.to_date(F.col(source))
    return df.withColumns({"ano": F.year(day).cast("int"), "mes": F.month(day).cast("int")})


def normalize_batch(df: DataFrame, op_default: str = "I",
                    candidates: Sequence[str] = PARTITION_SOURCES) -> DataFrame:
    """Every landing step in order: types, technical columns, partition column chosen
    before defaults are added, change tag, year and month."""
    df = drop_technical(normalize_types(df))
    source = partition_source(df, candidates)
    df = default_columns(df, {"op": op_default})
    return derive_year_month(df, source)


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Select, rename and cast by ``(source, source_type, target, target_type)``; values
    that do not convert become null."""
    return df.select(*[F.col(f"`{src}`").try_cast(target_type).alias(target)
                       for src, _src_type, target, target_type in mappings])


def route_landing(path: str) -> tuple[str, str] | None:
    """``(db, table)`` of a landed file from ``<prefix>/<db>/<schema>/<table>/<file>``."""
    parts = [p for p in path.rstrip("/").split("/") if p]
    if len(parts) < 4:
        return None
    return parts[-4], parts[-2]


def lake_ingest_folder(spark: SparkSession, landing_root: str, lake_root: str, log_path: str) -> list[tuple[str, str]]:
    """Ingest every landed table folder under ``landing_root`` (one batch per table
    folder, routed by its path) that the log has not seen; returns the (db, table)
    pairs appended. Files are listed without reading their contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(landing_root).select("path"))
    folder_col = F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder")
    folders = sorted(row.folder for row in files.select(folder_col).distinct().collect())
    done = []
    for folder in folders:
        route = route_landing(folder + "/x")
        if route and ingest_batch(spark, folder, lake_root, route[0], route[1], log_path):
            done.append(route)
    return done


def lake_path(lake_root: str, db: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/{db}/{table.lower()}"


def partitioned_append(df: DataFrame, path: str, files_per_month: int = 8) -> None:
    """Append to the lake folder, partitioned by year and month. Each month's rows are first
    dealt over ``files_per_month`` groups, which bounds its files however many tasks read the
    batch, and spreads a month with most of the rows."""
    plain = [c for c, kind in df.dtypes if "map<" not in kind]  # maps have no hash
    group = F.pmod(F.xxhash64(*plain), F.lit(files_per_month))
    df.repartition("ano", "mes", group).write.mode("append").partitionBy("ano", "mes").parquet(path)


def register_lake_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make the lake folder queryable by SQL name (an external Parquet table whose
    partitions are discovered from the folder)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def processed_batches(spark: SparkSession, log_path: str) -> DataFrame:
    return key_set_scan(spark, log_path, LOG_SCHEMA)


def ingest_batch(spark: SparkSession, batch_path: str, lake_root: str, db: str, table: str,
                 log_path: str) -> bool:
    """Append one landed Parquet batch (read with its own schema) to the lake unless the
    log says it was already ingested; log it after the append commits. Returns whether
    anything was appended. The landed files are left in place.

    The append and the log entry are two commits: a failure between them makes a rerun
    append the batch again. :func:`kestrel.streaming.ingest.stream_ingest` commits data
    and progress together and is the exactly-once form."""
    done = processed_batches(spark, log_path).filter(F.col("batch") == F.lit(batch_path)).limit(1).count()
    if done:
        return False
    target = lake_path(lake_root, db, table)
    partitioned_append(normalize_batch(parquet_scan(spark, batch_path, merge_schema=True)), target)
    spark.createDataFrame([(batch_path, target)], LOG_SCHEMA).write.mode("append").parquet(log_path)
    return True
