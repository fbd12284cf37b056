"""Key sets: one-column Parquet datasets of entity keys to rebuild, and a small
append-only state table of high-water marks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType(), False),
    T.StructField("data_exportacao", T.TimestampNTZType(), True),
])


def key_schema(column: str, data_type: T.DataType = T.LongType()) -> T.StructType:
    return T.StructType([T.StructField(column, data_type, True)])


def key_set_sink(keys: DataFrame, path: str, compression: str = "snappy") -> None:
    """Replace the key set at ``path``. An empty input still writes a typed, empty
    dataset, so readers can tell "nothing changed" from "never written"."""
    keys.write.mode("overwrite").option("compression", compression).parquet(path)


def key_set_scan(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """Read a key set with a declared schema. No path, a missing folder or an empty
    folder all mean "nothing to do" and give a typed empty frame."""
    if path:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Unable to infer schema" not in str(exc):
                raise
    return spark.createDataFrame([], schema)


def read_marks(spark: SparkSession, path: str) -> DataFrame:
    """Current high-water mark per entity: the greatest bound appended so far."""
    state = key_set_scan(spark, path, STATE_SCHEMA)
    return state.groupBy("entity").agg(F.max("data_exportacao").alias("data_exportacao"))


def append_mark(spark: SparkSession, path: str, entity: str, bound) -> None:
    """Record a new bound for ``entity``. Appending keeps every earlier bound, so a run
    that fails before this call leaves the previous bound in force."""
    row = spark.createDataFrame([(entity, bound)], STATE_SCHEMA)
    row.write.mode("append").parquet(path)
