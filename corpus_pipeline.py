"""From raw documents to token ids: drop poor texts, keep one of each group of near
duplicates, drop documents that hold benchmark passages, mask personal data, encode.

Each stage takes (session, documents, folder of the corpus' tables). :func:`run` stores what
a stage returns and hands the stored table to the next, so a lost executor costs one stage
at most. ``doc_id`` names a document: rows that share an id stay or go together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, jobs, pii, quality
from kestrel.llm.decontamination import is_evidence, measure_hits
from kestrel.llm.near_duplicates import near_duplicates
from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table
from kestrel.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids in ``dropped``. Those are stored first: if they turn out few,
    Spark broadcasts them and leaves the texts where they are."""
    dropped = stage_table(dropped.select("doc_id").distinct(), scratch_path(docs.sparkSession, name))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose quality score is at least 0.5."""
    return docs.filter(quality.quality_column(F.col("text"), jobs.learn_quality(spark, folder)) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    return without(docs, near_duplicates(docs.select("doc_id", "text")).filter("doc_id <> class_id"), "near-duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item, or consist mostly of a short one."""
    found = measure_hits(docs.select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return without(docs, found.filter(is_evidence()), "contaminated")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", pii.redacted_column(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document; ``intact`` tells whether they decode to its text."""
    tokens = docs.select("doc_id", "text", bpe.round_trip_column(F.col("text"), jobs.tokenizer_path()).alias("tokens"))
    return tokens.select("doc_id", F.col("tokens.ids").alias("token_ids"), F.size("tokens.ids").cast("long").alias("n_tokens"),
                         (F.col("tokens.decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("drop poor texts", drop_poor_texts),
    ("drop near duplicates", drop_near_duplicates),
    ("drop contaminated", drop_contaminated),
    ("mask personal data", mask_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), scratch_path(spark, name.replace(" ", "-")))
    return docs
