"""Lake ingestion as a restartable file stream.

The file source's checkpoint records which landed files were consumed, and the Parquet
file sink commits each micro-batch atomically in its metadata log, so a stop and
restart neither re-reads a file nor loses one, and a run with no new files adds no
rows. ``availableNow`` drains what has landed and stops, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from kestrel.sources.lake import normalize_batch


def stream_ingest(spark: SparkSession, landing_dir: str, lake_dir: str, checkpoint: str,
                  schema: T.StructType | None = None, max_files_per_trigger: int | None = None) -> None:
    """Consume every landed Parquet file under ``landing_dir`` once, normalise it and
    append it to ``lake_dir`` partitioned by ``ano`` and ``mes``. Blocks until the files
    present at start are processed."""
    if schema is None:
        schema = spark.read.parquet(landing_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    out = normalize_batch(reader.parquet(landing_dir))
    query = (out.writeStream.format("parquet").partitionBy("ano", "mes")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(lake_dir))
    query.awaitTermination()
