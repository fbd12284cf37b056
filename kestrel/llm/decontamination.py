"""Benchmark decontamination by winnowing.

A text's fingerprints are the least hashes of ``GRAM`` consecutive words in every stretch of
``WINDOW`` words. Equal stretches have equal fingerprints, so documents that share none with
the benchmark share no stretch of ``WINDOW`` words with it either. The others are extended:
all their stretches are compared word by word with those of the items. Items shorter than a
stretch count as a whole; every run of as many words is then a fingerprint.

Everything runs in DataFrame expressions. Null texts have no words. Benchmark rows without
an id can't be reported and take no part.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table

#: What separates words: all of ASCII but digits and lower-case letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 5
KEY = ["_id", "_text_hash"]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text, in lower case as far as A to Z go."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATOR), "")


def starts(count: Column, length: int) -> Column:
    """0 to the last place where ``length`` of ``count`` values can start; maybe none."""
    return F.when(count >= length, F.sequence(F.lit(0), count - length)).otherwise(F.array().cast("array<int>"))


def runs(values: Column, length: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of every ``length`` consecutive values of an array."""
    return F.transform(starts(F.size(values), length), lambda i: combine(*[F.get(values, i + k) for k in range(length)]))


def stretch_fingerprints(hashes: Column, length: int) -> Column:
    """The fingerprint of every stretch of ``length`` words, from the hashes of the words: its
    least gram hash, or its own hash if it is shorter than ``WINDOW``."""
    if length < WINDOW:
        return runs(hashes, length, F.xxhash64)
    return bound(runs(hashes, GRAM, F.xxhash64), lambda grams: runs(grams, WINDOW - GRAM + 1, F.least))


def stretches(text: Column, lengths: list[int]) -> Column:
    """``array<struct<start, length, fingerprint, wording>>``: every stretch of each length."""
    def of_length(found: Column, length: int) -> Column:
        prints = bound(F.transform(found, lambda w: F.xxhash64(w)), lambda hashes: stretch_fingerprints(hashes, length))
        return F.transform(prints, lambda p, i: F.struct(
            (i + 1).alias("start"), F.lit(length).alias("length"), p.alias("fingerprint"),
            F.array_join(F.slice(found, i + 1, length), " ").alias("wording")))
    return bound(words(text), lambda found: F.concat(*[of_length(found, n) for n in lengths]))


def benchmark_stretches(benchmark: DataFrame) -> DataFrame:
    """Distinct stretches of the items: (length, fingerprint, wording, items)."""
    counted = benchmark.filter("item_id is not null").select("item_id", "text", F.least(F.size(words(F.col("text"))), F.lit(WINDOW)).alias("length"))
    own = F.coalesce(*[F.when(F.col("length") == n, stretches(F.col("text"), [n])) for n in range(1, WINDOW + 1)])
    return (counted.filter("length > 0")
            .select("item_id", F.explode(own).alias("s"))
            .groupBy("s.length", "s.fingerprint", "s.wording").agg(F.collect_set("item_id").alias("items")))


def hit_words(spans: Column) -> Column:
    """Number of words that sorted (start, end) spans cover, ends exclusive."""
    first = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("done"))
    return F.aggregate(spans, first, lambda seen, s: F.struct(
        (seen["covered"] + F.greatest(s["end"] - F.greatest(s["start"], seen["done"]), F.lit(0))).alias("covered"),
        F.greatest(s["end"], seen["done"]).alias("done")))["covered"]


def is_evidence() -> Column:
    """Whether the longest stretch found shows that a document holds an item: it is ``WINDOW``
    words long, or a shorter item that makes up most of the document. A short item inside a
    longer text, such as a single common word, shows nothing."""
    return (F.col("longest_hit") >= WINDOW) | (2 * F.col("longest_hit") > F.col("n_words"))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark stretches in each document: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    one), ``items`` (ids of the items they come from, as text, sorted). One row for each row
    of ``documents``; both tables need ``text`` beside their id."""
    return measure_hits(documents, benchmark).drop("longest_hit")


def measure_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What :func:`find_contamination` gives, and ``longest_hit``, the words of the longest
    stretch found (0 if none)."""
    spark = documents.sparkSession
    known = stage_table(benchmark_stretches(benchmark), scratch_path(spark, "benchmark-stretches"))
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())  # at most WINDOW
    rows = documents.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash"), "text")
    counts = rows.select(*KEY, F.size(words(F.col("text"))).cast("long").alias("n_words"))
    if not lengths:
        return counts.select(F.col("_id").alias("doc_id"), "n_words", F.lit(0).cast("long").alias("n_hit"),
                             F.array().cast("array<string>").alias("items"), F.lit(0).alias("longest_hit"))

    prints = bound(F.transform(words(F.col("text")), lambda w: F.xxhash64(w)), lambda hashes: F.array_distinct(
        F.concat(*[stretch_fingerprints(hashes, n) for n in lengths])))
    suspects = (rows.select(*KEY, F.explode(prints).alias("fingerprint"))
                .join(known.select("fingerprint").distinct(), "fingerprint", "left_semi").select(*KEY).distinct())
    suspects = stage_table(suspects, scratch_path(spark, "suspects"))

    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"s.{k}")) for k in KEY]
    extended = (rows.alias("d").join(suspects.alias("s"), same, "left_semi")
                .select(*KEY, F.explode(stretches(F.col("text"), lengths)).alias("s")).select(*KEY, "s.*")
                .join(known, ["length", "fingerprint", "wording"]))
    found = extended.groupBy(*KEY).agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda i: i.cast("string"))).alias("items"),
        F.max("length").alias("longest_hit"))
    found = found.select(*KEY, hit_words(F.col("spans")).cast("long").alias("n_hit"), "items", "longest_hit")

    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"f.{k}")) for k in KEY]
    return counts.alias("d").join(found.alias("f"), same, "left").select(
        F.col("d._id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("longest_hit", F.lit(0)).alias("longest_hit"))
