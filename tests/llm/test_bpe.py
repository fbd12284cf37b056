import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import bpe

ODD_TEXTS = ["", None, "a" * 3000, "aaa aaa", "<|endoftext|>hi<|endoftext|><|endoft", "\x1c\x1d \x85\xa0 x  y\n\n z", "’s don't I'LL 12½ ٣٤",
             "漢字かな😀👩‍👧 é ​﻿", "\0\x7f  ", " " * 100 + "x", "=-" * 2000, "the the", "the the"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_round_trip_equal_the_tokenizers_library(spark, path, data_root):
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + [r[0] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    # A column named like the operator's own output must not disturb it.
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n int, text string, ids string")
    encoded = rows.select("n", bpe.encode_column(F.col("text"), path).alias("tokens"))
    found = {r["n"]: r for r in encoded.withColumn("back", bpe.decode_column(F.col("tokens"), path)).collect()}
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[n]["tokens"] == ids
        assert found[n]["back"] == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_decoding_no_ids_and_broken_bytes(spark, path):
    first_byte = bpe.ByteBpe.load(path).byte_ids[0xC3].item()
    rows = spark.createDataFrame([(0, None), (1, []), (2, [first_byte])], "n int, ids array<int>")
    assert [r[0] for r in rows.orderBy("n").select(bpe.decode_column(F.col("ids"), path)).collect()] == ["", "", "�"]
    assert rows.limit(0).select(bpe.decode_column(F.col("ids"), path)).collect() == []
