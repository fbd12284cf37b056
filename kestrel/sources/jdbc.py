"""Relational databases over JDBC: pushed-down subquery reads, range-split parallel
reads and table replacement. Connection options come from the caller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

FETCH_SIZE = 10_000


def jdbc_query_scan(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
                    condition: str | None = None, properties: dict[str, str] | None = None,
                    driver: str | None = None) -> DataFrame:
    """Read ``SELECT columns FROM table WHERE condition`` as a subquery evaluated by the
    database (the projection and filter are pushed down as written)."""
    cols = ", ".join(columns) if columns else "*"
    query = f"SELECT {cols} FROM {table}" + (f" WHERE {condition}" if condition else "")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q") \
        .option("fetchsize", str(FETCH_SIZE))
    if driver:
        reader = reader.option("driver", driver)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_partitioned_scan(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                          partitions: int, properties: dict[str, str] | None = None,
                          drop_split_column: bool = False) -> DataFrame:
    """Parallel read split into ``partitions`` ranges of a numeric ``column``. The bounds
    only shape the ranges; rows outside them are still read by the edge partitions."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions))
              .option("fetchsize", str(FETCH_SIZE)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.drop(column) if drop_split_column else df


def jdbc_table_sink(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                    batch_size: int = FETCH_SIZE) -> None:
    """Replace ``table`` with ``df`` (each task writes its partition in batches)."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
