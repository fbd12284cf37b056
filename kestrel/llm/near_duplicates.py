"""Near duplicates: a Jaccard join on word n-grams with Bayesian candidate pruning.

Texts with the same words are one class from the start and compared once. MinHash values,
cut into bands, bring together texts that may be similar; of the groups that arise, every
pair is compared in steps. After each step the matches so far give the posterior
probability that the pair reaches the threshold; pairs for which it falls below
``TOLERANCE`` are dropped. The similarity of the rest is computed exactly.

A pair at the threshold is missed by all bands with a probability of about 1e-7. Large groups
are cut into tiles, and each pair of tiles is a task of its own. A task returns a number of
links and one connecting edge for each text, never the pairs.
"""

import hashlib
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kestrel.llm.codepoints import character_table, code_points
from kestrel.llm.components import connected_components
from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 40, 5
HASHES = BANDS * BAND_ROWS
STEP = 40
TOLERANCE = 1e-9
#: Texts, and n-grams, of one tile.
TILE_TEXTS, TILE_GRAMS = 1024, 1_000_000
#: N-grams that are compared at a time.
RANGE_GRAMS = 200_000
ODD = np.uint64(0x9E3779B97F4A7C15)

_word_characters: np.ndarray | None = None


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word (run of letters, digits and underscores) in lower case."""
    global _word_characters
    if _word_characters is None:
        _word_characters = character_table(lambda c: c.isalnum() or c == "_")
    codes = code_points(text.lower())
    inside = np.concatenate([[False], _word_characters[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Each character's place in its word sets its factor; the sums are taken word by word.
    place = np.arange(len(codes)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(codes)]))
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, ODD))
    values = mixed(codes.astype(np.uint64) + ODD) * powers[np.minimum(place, len(powers) - 1)]
    values[~inside[1:-1]] = 0
    return mixed(np.add.reduceat(values, starts))


def grams(words: np.ndarray) -> np.ndarray:
    """The distinct hashes of ``WORDS`` consecutive words, sorted; a shorter text is one."""
    if not len(words):
        return words
    n = min(WORDS, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = mixed(total + words[k:len(words) - n + 1 + k]) * ODD
    return np.unique(total)


@cache
def hash_functions() -> np.ndarray:
    """The factor and the summand of each of ``HASHES`` hash functions."""
    factors = np.random.default_rng(1).integers(1, 2**32, (2, HASHES), np.uint32)
    factors[0] |= 1
    return factors


def minhash(found: np.ndarray) -> np.ndarray:
    """The least value of the n-grams under each of ``HASHES`` hash functions."""
    factors, summands = hash_functions()
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        values = short[at:at + 512, None] * factors + summands
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x85EBCA6B)
        np.minimum(least, values.min(0), out=least)
    return least


def sketch_column(text: Column) -> Column:
    """``struct<words_key, size, minhash>``: a digest of the text's words, its number of distinct
    n-grams and its MinHash values. Texts without words have a null key."""
    @arrow_udf("struct<words_key:binary,size:int,minhash:binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = word_hashes(text.as_py() or "")
            found = grams(words)
            rows.append({"words_key": hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None,
                         "size": len(found), "minhash": minhash(found).tobytes()} if len(words) else {"size": 0})
        return pa.array(rows, pa.struct([("words_key", pa.binary()), ("size", pa.int32()), ("minhash", pa.binary())]))

    return sketch.asNondeterministic()(text)  # else Spark may run it once per use


def grams_column(text: Column) -> Column:
    """The hashes of a text's n-grams as bytes."""
    @arrow_udf("binary")
    def gram_bytes(texts: pa.Array) -> pa.Array:
        return pa.array((grams(word_hashes(t.as_py() or "")).tobytes() for t in texts), pa.binary())

    return gram_bytes(text)


@cache
def fewest_matches(threshold: float) -> list[int]:
    """After each step, the matches at which a pair stays: with fewer, and all similarities
    equally likely beforehand, the probability of reaching the threshold is below
    ``TOLERANCE``. Working this out takes longer than comparing a small group, so it is kept."""
    def reaches(matches: int, of: int) -> float:
        return sum(comb(of + 1, k) * threshold**k * (1 - threshold) ** (of + 1 - k) for k in range(matches + 1))
    return [next(m for m in range(n + 1) if reaches(m, n) >= TOLERANCE) for n in range(STEP, HASHES + 1, STEP)]


def candidate_pairs(hashes: np.ndarray, sizes: np.ndarray, tiles: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that survive the pruning: of one tile all pairs, of two those across."""
    fewest = fewest_matches(threshold)
    left, right = (tiles == tiles.min()).nonzero()[0], (tiles == tiles.max()).nonzero()[0]
    matches = np.zeros((len(left), len(right)), np.uint8)
    for k in range(STEP):
        matches += hashes[left, k][:, None] == hashes[right, k]
    # Similar sets have similar sizes.
    small, large = np.minimum(sizes[left][:, None], sizes[right]), np.maximum(sizes[left][:, None], sizes[right])
    keep = (matches >= fewest[0]) & (small >= threshold * large)
    if tiles.min() == tiles.max():
        keep = np.triu(keep, 1)
    i, j = keep.nonzero()
    count = matches[i, j].astype(np.int32)
    i, j = left[i], right[j]
    for step, least in enumerate(fewest[1:], 1):
        part = slice(step * STEP, (step + 1) * STEP)
        for at in range(0, len(i), 65_536):
            some = slice(at, at + 65_536)
            count[some] += (hashes[i[some], part] == hashes[j[some], part]).sum(1)
        i, j, count = (x[count >= least] for x in (i, j, count))
    return i, j


def shared_grams(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets i and j, pair by pair."""
    used = np.unique(np.concatenate([i, j]))
    if len(i) <= 4 * len(used):
        return np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(i, j)], np.int64)
    # Many pairs among few texts: products of incidence matrices, one range of n-grams at a time.
    parts = 1 + sum(len(sets[a]) for a in used) // RANGE_GRAMS
    limits = np.array([2**64 * k // parts for k in range(1, parts)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(sets[a], limits), len(sets[a])] for a in used])
    i, j = np.searchsorted(used, i), np.searchsorted(used, j)
    shared = np.zeros((len(used), len(used)), np.float32)
    for first, last in zip(cuts.T[:-1], cuts.T[1:]):
        row = np.repeat(np.arange(len(used)), last - first)
        _, column, held_by = np.unique(np.concatenate([sets[a][x:y] for a, x, y in zip(used, first, last)]), return_inverse=True, return_counts=True)
        number = np.cumsum(held_by > 1) - 1
        row, column = row[held_by[column] > 1], number[column[held_by[column] > 1]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for at in range(0, int(number[-1]) + 1 if len(number) else 0, 1024):
            start, end = np.searchsorted(column, [at, at + 1024])
            incidence = np.zeros((len(used), 1024), np.float32)
            incidence[row[start:end], column[start:end] - at] = 1
            shared += incidence @ incidence.T
    return shared[i, j].astype(np.int64)


def least_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n texts, the first one that links lead to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        root = root[root]
        if (root == before).all():
            return root


def link_tiles(threshold: float):
    """Compares the texts of one task; one row for each text that has a link."""
    schema = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("linked_to", pa.int64())])

    def link(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows.column("node").to_numpy())
        ids, tiles, sizes = (rows.column(c).to_numpy()[order] for c in ("node", "tile", "size"))
        hashes = np.frombuffer(b"".join(rows.column("minhash").to_pylist()), np.uint32).reshape(len(ids), HASHES)[order]
        i, j = candidate_pairs(hashes, sizes, tiles, threshold)
        if len(i):
            grams_of = rows.column("grams")
            sets = [np.frombuffer(grams_of[k].as_buffer(), np.uint64) for k in order.tolist()]  # not copied
            shared = shared_grams(sets, i, j)
            similar = shared >= threshold * (sizes[i] + sizes[j] - shared) - 1e-9
            i, j = i[similar], j[similar]
        links = np.bincount(np.concatenate([i, j]), minlength=len(ids))
        found = links.nonzero()[0]
        return pa.table([ids[found], links[found], ids[least_linked(len(ids), i, j)[found]]], schema=schema)

    return link


def tile_pairs(tile: Column, tiles: Column) -> Column:
    """The pairs of tiles that a text of ``tile`` takes part in."""
    return F.transform(F.sequence(F.lit(0), tiles - 1), lambda other: F.struct(
        F.least(tile, other).alias("first"), F.greatest(tile, other).alias("second")))


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Near-duplicate classes of ``documents`` (doc_id, text), one row for each: ``doc_id``;
    ``class_id``, the smallest id that similar texts lead to; ``text_id``, the smallest id with
    the same words; ``n_copies``, the documents with these words; ``n_links``, the other texts
    with a similarity of at least ``threshold``. Null texts and texts without words are alone
    in their class. Rows without an id are left out. Rows that share an id are told apart by
    their texts."""
    spark = documents.sparkSession
    sketches = (documents.filter("doc_id is not null")
                .select("doc_id", F.xxhash64("text").alias("text_hash"), sketch_column(F.col("text")).alias("s"))
                .select("doc_id", "text_hash", "s.*"))
    sketches = stage_table(sketches, scratch_path(spark, "sketches"))
    texts = (sketches.filter("size > 0").groupBy("words_key")
             .agg(F.min(F.struct(F.col("doc_id").alias("text_id"), "text_hash", "size", "minhash")).alias("t"), F.count("*").alias("n_copies"))
             .select("words_key", "n_copies", "t.*", F.monotonically_increasing_id().alias("node")))
    texts = stage_table(texts, scratch_path(spark, "texts"))

    width = 4 * BAND_ROWS
    buckets = texts.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(
        b, F.substring(F.col("minhash"), b * width + 1, F.lit(width))))).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("a"), F.count("*").alias("n")).filter("n > 1").select("bucket", "a")
    shared = stage_table(shared, scratch_path(spark, "buckets"))
    groups = connected_components(buckets.join(shared, "bucket").filter("a <> node").select("a", F.col("node").alias("b")))

    members = groups.join(texts, "node").select("node", "text_id", "text_hash", "component", "size", "minhash")
    tiles = members.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("size") / TILE_GRAMS)).cast("int").alias("tiles"))
    tiles = stage_table(tiles, scratch_path(spark, "tiles"))
    members = members.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    wanted = (documents.select(F.col("doc_id").alias("text_id"), F.xxhash64("text").alias("text_hash"), "text")
              .join(members, ["text_id", "text_hash"]).dropDuplicates(["text_id", "text_hash"]))
    linked = (wanted.select("node", "component", "tile", "size", "minhash", grams_column(F.col("text")).alias("grams"), "tiles")
              .withColumn("pair", F.explode(tile_pairs(F.col("tile"), F.col("tiles")))).drop("tiles")
              .groupBy("component", "pair").applyInArrow(link_tiles(threshold), "node long, links long, linked_to long"))
    linked = stage_table(linked, scratch_path(spark, "links"))

    classes = connected_components(linked.select(F.col("linked_to").alias("a"), F.col("node").alias("b")))
    least = classes.join(texts.select("node", "text_id"), "node").groupBy("component").agg(F.min("text_id").alias("class_id"))
    least = stage_table(least, scratch_path(spark, "class-ids"))
    found = (texts.select("words_key", "node", "text_id", "n_copies")
             .join(linked.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left")
             .join(classes.join(least, "component").select("node", "class_id"), "node", "left")
             .select("words_key", "text_id", "n_copies", F.coalesce("class_id", "text_id").alias("class_id"),
                     F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")))
    found = stage_table(found, scratch_path(spark, "classes"))
    columns = ["doc_id", "class_id", "text_id", "n_copies", "n_links"]
    alone = sketches.filter("size = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("text_id"),
                                               F.lit(1).cast("long").alias("n_copies"), F.lit(0).cast("long").alias("n_links"))
    return sketches.filter("size > 0").select("doc_id", "words_key").join(found, "words_key").select(*columns).union(alone)
