"""Exact duplicates, found in two passes with a Bloom filter.

Every text is reduced to a digest where it is read; texts themselves are never shuffled. The
first pass finds the bits of the filter that more than one row sets. Each task sends a bit
once, so a text that a third of all rows hold weighs no more than any other. The second pass
tests every digest: where a bit was set by this row alone, no other row has the text, and the
row goes straight to the result. Only the rest is grouped and joined by digest.

The filter grows with the table up to ``MAX_BLOCKS``. Beyond that it lets more rows through to
the grouping, which then sorts them out; results don't depend on it.

Everything runs in DataFrame expressions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table

#: The filter is cut into bitmaps of 4 KB; a row sets ``BITS_SET`` bits of one of them.
BLOCK_BITS = 32_768
BITS_SET = 2
BITS_PER_ROW = 16
#: At most 32 MB of bitmaps are broadcast.
MAX_BLOCKS = 8_192
#: Texts with more than this part of all rows are joined by broadcast; there are fewer than its inverse.
HOT_PART = 1 / 1000


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text with A to Z in lower case; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


def bits_of(digest: Column) -> Column:
    """The bits that a digest sets within its block."""
    return F.array(*[F.pmod(F.xxhash64(digest, F.lit(k)), F.lit(BLOCK_BITS)) for k in range(BITS_SET)])


def block_of(digest: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(blocks))


def repeated_bits(digests: DataFrame, blocks: int) -> DataFrame:
    """The filter: for each ``block``, a bitmap of the bits that at least two rows set."""
    bits = digests.select(block_of(F.col("text_sha256"), blocks).alias("block"), F.explode(F.array_distinct(bits_of(F.col("text_sha256")))).alias("bit"))
    repeated = bits.groupBy("block", "bit").count().filter("count > 1")
    # Dealt by block first, so that a block's bitmap is built once and not once in every task.
    return repeated.repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def all_set(bitmap: Column, bits: Column) -> Column:
    """Whether a bitmap (null: empty) holds all the bits."""
    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (bit % 8).cast("int")) == 1
    return F.coalesce(F.forall(bits, is_set), F.lit(False))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of equal texts in ``documents`` (doc_id, text), one row for each row: ``doc_id``,
    ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` (whether the row has
    that id) and ``text_sha256``. Texts that differ only in the case of A to Z are equal, and a
    null text equals an empty one. Rows that share an id count one by one and are kept
    together. Rows without an id are left out, as nothing could refer to them."""
    spark = documents.sparkSession
    digests = stage_table(documents.filter("doc_id is not null").select("doc_id", text_digest(F.col("text")).alias("text_sha256")),
                          scratch_path(spark, "digests"))
    rows = digests.count()
    blocks = min(MAX_BLOCKS, 1 + rows * BITS_PER_ROW // BLOCK_BITS)
    filter_blocks = stage_table(repeated_bits(digests, blocks), scratch_path(spark, "repeated-bits"))
    tested = (digests.withColumn("block", block_of(F.col("text_sha256"), blocks)).join(F.broadcast(filter_blocks), "block", "left")
              .select("doc_id", "text_sha256", all_set(F.col("bitmap"), bits_of(F.col("text_sha256"))).alias("maybe_repeated")))

    candidates = stage_table(tested.filter("maybe_repeated").drop("maybe_repeated"), scratch_path(spark, "maybe-repeated"))
    groups = stage_table(candidates.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                         scratch_path(spark, "groups"))
    is_hot = F.col("group_size") > rows * HOT_PART
    hot = F.broadcast(groups.filter(is_hot))
    grouped = (candidates.join(hot, "text_sha256")
               .unionByName(candidates.join(hot, "text_sha256", "left_anti").join(groups.filter(~is_hot), "text_sha256")))
    alone = tested.filter("not maybe_repeated").select("doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return grouped.unionByName(alone).select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
