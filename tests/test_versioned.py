"""Tables updated by bucket: what an update writes, what it leaves, and what a failed one does."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel.sources.versioned import VersionedTable

SCHEMA = "k long, v string"


def files(path):
    return set(glob.glob(f"{path}/data/*/*/*.parquet"))


def rows(frame):
    return dict(map(tuple, frame.collect()))


def test_an_update_writes_only_the_buckets_of_changed_keys(spark):
    path = tempfile.mkdtemp(prefix="kestrel-versioned-")
    table = VersionedTable(spark, path, "k", spark.createDataFrame([], SCHEMA).schema, buckets=16)
    assert rows(table.read()) == {}
    table.update(spark.createDataFrame([(i, "old") for i in range(200)], SCHEMA))
    before = files(path)
    changed = spark.createDataFrame([(3,), (7,), (500,)], "k long")
    found = rows(table.update(spark.createDataFrame([(3, "new"), (500, "added")], SCHEMA), changed))  # 7 is gone
    assert found == {i: "old" for i in range(200) if i not in (3, 7)} | {3: "new", 500: "added"}
    assert before <= files(path) and len(files(path) - before) <= 3
    assert rows(table.read(version=1)) == dict.fromkeys(range(200), "old")


def test_a_failed_update_leaves_the_version_before(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="kestrel-versioned-"), "k", spark.createDataFrame([], SCHEMA).schema, buckets=2)
    table.update(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    keys = spark.createDataFrame([(1,)], "k long")
    with pytest.raises(Exception, match="broken"):
        table.update(keys.select("k", F.raise_error(F.lit("broken")).cast("string").alias("v")), keys)
    assert rows(table.read()) == {1: "a", 2: "b"}
    assert rows(table.update(table.read().limit(0), spark.createDataFrame([(1,), (2,)], "k long"))) == {}
    assert rows(table.read()) == {} and os.path.isdir(f"{table.path}/versions")
