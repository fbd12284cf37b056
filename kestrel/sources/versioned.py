"""Tables that are updated in part: rows lie in buckets by key, and a list of versions tells
which folder holds each bucket.

An update writes only the buckets that hold changed keys, to a folder of its own, and then adds
a version to the list. All other files stay as they are. Until the list is written, readers see
the version before; a run that fails leaves that one in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.keysets import key_set_scan
from kestrel.sources.tables import parquet_scan

LIST = "version long, bucket int, folder string"


class VersionedTable:
    """``key`` deals the rows over ``buckets``. Take more buckets the larger the table is: an
    update rewrites at least one of them."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema, buckets: int = 64):
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path.rstrip("/"), key, schema, buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def versions(self) -> DataFrame:
        return key_set_scan(self.spark, f"{self.path}/versions", self.spark.createDataFrame([], LIST).schema)

    def folders(self, version: int | None = None) -> tuple[int, dict[int, str]]:
        """The newest version, or that asked for, and its folder per bucket (at most ``buckets``)."""
        listed = self.versions()
        version = listed.agg(F.max("version")).first()[0] if version is None else version
        rows = listed.filter(F.col("version") == version).collect() if version else []
        return version or 0, {r.bucket: r.folder for r in rows if r.folder}

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}/bucket={bucket}" for bucket, folder in folders.items()]
        return parquet_scan(self.spark, *paths).select(*self.schema.names) if paths else self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        return self._rows(self.folders(version)[1])

    def update(self, rows: DataFrame, changed: DataFrame | None = None) -> DataFrame:
        """Replace the rows of the keys in ``changed`` (None: all) by ``rows``, which holds no other
        keys, and return the new version."""
        version, folders = self.folders()
        if changed is not None:
            touched = {r[0] for r in changed.select(self._bucket()).distinct().collect()}
            kept = self._rows({b: f for b, f in folders.items() if b in touched})
            rows = rows.unionByName(kept.join(changed.select(self.key).distinct(), self.key, "left_anti"))
        else:
            touched = set(range(self.buckets))
        folder = uuid.uuid4().hex
        target = f"{self.path}/data/{folder}"
        (rows.select(*self.schema.names).withColumn("bucket", self._bucket()).repartition("bucket")
         .write.partitionBy("bucket").parquet(target))
        # A bucket whose last row went has no folder any more.
        schema = self.spark.createDataFrame([], "bucket int").schema
        written = {r[0] for r in self.spark.read.schema(schema).parquet(target).distinct().collect()}
        folders = {b: f for b, f in folders.items() if b not in touched} | dict.fromkeys(written, folder)
        listed = [(version + 1, bucket, name) for bucket, name in folders.items()] or [(version + 1, None, None)]
        self.spark.createDataFrame(listed, LIST).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return self.read(version + 1)
