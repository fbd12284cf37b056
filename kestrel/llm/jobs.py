"""Corpus jobs: each takes a session and the folder of a corpus' tables, applies one operator
to a whole table and returns its result.

Models are learned from rows that a hash of their id leaves for training, so that the other
rows (``held_out``) can measure them.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (bpe, decontamination, exact_duplicates, html_text, language, licenses, near_duplicates, nearest, pii, quality,
                         warc, whitening)
from kestrel.llm.sampling import sample_per_label
from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table
from kestrel.sources.tables import read_table

#: Texts of each language, and of each quality label, that a model learns from, about.
LANGUAGE_SAMPLE, QUALITY_SAMPLE = 300, 1500
TOKENIZER_FILE = "byte_bpe_50k.json"


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all are."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)).eqNullSafe(1)


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens, and digests of the ids and
    of the decoded text."""
    tokens = bpe.round_trip_column(F.col("text"), tokenizer or tokenizer_path())
    return (read_table(spark, folder, "documents").select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.array_join("ids", ",")).alias("ids_sha256"),
                    digest(F.col("decoded")).alias("decoded_sha256")))


def learn_languages(documents: DataFrame) -> language.LanguageModels:
    """Language models from a bounded sample of the training documents."""
    rows = documents.select("doc_id", "text", "lang").filter(~held_out(F.col("doc_id")) & F.col("text").isNotNull())
    texts: dict[str, list[str]] = {}
    for row in sample_per_label(rows, "lang", "doc_id", LANGUAGE_SAMPLE).orderBy("doc_id").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return language.LanguageModels.fit(texts)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document. ``accepted`` is false where a text looks like
    none of the learned languages."""
    documents = read_table(spark, folder, "documents")
    found = language.language_column(F.col("text"), learn_languages(documents))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store every page in WARC archives, make their records reachable one by one, and read
    them back: size and digest of each page, and which page it repeats."""
    target = scratch_path(spark, "warc")
    records = warc.mark_revisits(read_table(spark, folder, "pages"))
    streams = stage_table(warc.write_archives(records, f"{target}/streams"), f"{target}/streams-written")
    archives = stage_table(warc.normalise_archives(streams, f"{target}/archives"), f"{target}/archives-written")
    page = lambda urn: F.when(F.length(urn) > 9, F.substring(urn, 10, 20)).cast("long")  # after "urn:page:"
    return warc.read_archives(archives, with_payload=False).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", html_text.main_text_column(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def learn_quality(spark: SparkSession, folder: str) -> quality.NeighbourVote:
    """A quality model from a bounded sample of the labelled training documents."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").filter(~held_out(F.col("doc_id")))
    sample = F.broadcast(sample_per_label(labels, "quality", "doc_id", QUALITY_SAMPLE))  # a few thousand ids
    rows = read_table(spark, folder, "documents").select("doc_id", "text").join(sample, "doc_id").orderBy("doc_id").collect()
    return quality.NeighbourVote.fit([r["text"] for r in rows], [r["quality"] for r in rows])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality."""
    score = quality.quality_column(F.col("text"), learn_quality(spark, folder))
    return (read_table(spark, folder, "documents")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all others, of every fiftieth vector."""
    return nearest.top_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: their names, sorted, and where they stand."""
    found = read_table(spark, folder, "documents").select("doc_id", licenses.notices_column(F.col("text")).alias("notices"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"), "notices")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and the items."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: numbers by kind, a digest of the spans that hold by
    pattern alone, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", pii.spans_column(F.col("text")).alias("found"))
    counts = [F.size(F.array_remove(F.transform("found", lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}")
              for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, digest(pii.span_list(F.col("found"), pii.BASE_KINDS)).alias("base_sha256"),
                        pii.span_list(F.col("found"), pii.BASE_KINDS + pii.ADDED_KINDS).alias("spans"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it is the one to keep."""
    return exact_duplicates.exact_duplicates(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in 32 uncorrelated components of equal variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
