import os
from pathlib import Path

import duckdb
import pytest

from kestrel.llm import exact_duplicates, jobs

REFERENCE = Path(exact_duplicates.__file__).with_suffix(".sql").read_text()


def reference(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.execute(REFERENCE).fetchall(), key=str)


def found(documents):
    return sorted(map(tuple, exact_duplicates.exact_duplicates(documents).collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_reference_on_the_tables(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = sorted(map(tuple, jobs.exact_duplicate_groups(spark, folder).collect()), key=str)
    assert rows == reference(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").toArrow())


def test_odd_texts_large_groups_and_clashing_columns(spark):
    texts = [None, "", "A", "a", "Á", "á", " a", "a ", "x" * 300_000, "X" * 300_000, *["same"] * 500, *map(str, range(300))]
    rows = [(i, t, 0, "b") for i, t in enumerate(texts)] + [(2, "A", 0, "b"), (2, "other", 0, "b"), (None, "a", 0, "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, block int, bitmap string").repartition(5)
    assert found(documents) == reference(documents.select("doc_id", "text").toArrow())
    assert found(documents.limit(0)) == []


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"text {i % 4000}") for i in range(6000)], "doc_id long, text string")
    expected = found(documents)
    monkeypatch.setattr(exact_duplicates, "BLOCK_BITS", 8)
    monkeypatch.setattr(exact_duplicates, "MAX_BLOCKS", 1)
    assert found(documents) == expected
