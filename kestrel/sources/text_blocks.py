"""Records of delimited text whose quoted fields may hold line breaks, in two passes.

Whether a line begins inside a quoted field depends on every quote before it. The first pass
only counts lines and quotes per file block; chaining these few rows tells for each block its
first line number and whether a quote is open. With that, the second pass rebuilds records
block by block, each in one go over its bytes. Records that cross blocks come out in pieces,
at most two a block, which are joined at the end.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table

# Ships this module's code with each task, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES = "block_no long, first_line long, last_line long, separators long, begins boolean, ends boolean"


def chained_blocks(lines: DataFrame) -> DataFrame:
    """One row per block: its number, its first line's number in the text, and whether a quote is
    open where it begins."""
    blocks = lines.groupBy("text", "part", "start").agg(
        F.count("*").alias("lines"), F.sum(F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("text").orderBy("part", "start").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("text", "part", "start", F.monotonically_increasing_id().alias("block_no"),
                         (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1).alias("next_line"),
                         (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("is_open"))


class Block:
    """Rebuilds the records of one block from its lines, which may come in several batches."""

    def __init__(self, number: int, next_line: int, is_open: bool):
        self.number, self.next_line, self.is_open = number, next_line, is_open
        # The record that isn't complete yet: where it begins here, and whether it began before.
        self.first_line, self.separators, self.begins = next_line, 0, not is_open

    def records(self, lines: pa.LargeStringArray, separator: bytes) -> list[np.ndarray]:
        offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
        data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        quotes = np.r_[0, np.cumsum(data == ord('"'))] + int(self.is_open)
        found = np.ones(max(0, len(data) - len(separator) + 1), bool)
        for k, byte in enumerate(separator):
            found &= data[k:k + len(found)] == byte
        places = np.flatnonzero(found)
        places = places[quotes[places] % 2 == 0]
        separators = np.r_[0, np.cumsum(np.bincount(np.searchsorted(offsets, places, "right") - 1, minlength=len(lines)))]
        closed = np.flatnonzero(quotes[offsets[1:]] % 2 == 0)

        starts = np.r_[0, closed + 1]
        first, last = self.next_line + starts[:-1], self.next_line + closed
        counts, begins = separators[closed + 1] - separators[starts[:-1]], np.ones(len(closed), bool)
        rest = int(separators[-1] - separators[starts[-1]])
        if len(closed):
            first[0], counts[0], begins[0] = self.first_line, counts[0] + self.separators, self.begins
            self.first_line, self.separators, self.begins = self.next_line + int(starts[-1]), rest, True
        else:
            self.separators += rest
        self.next_line, self.is_open = self.next_line + len(lines), bool(quotes[-1] % 2)
        return [np.full(len(closed), self.number), first, last, counts, begins, np.ones(len(closed), bool)]

    def unfinished(self) -> list[np.ndarray]:
        rows = int(self.first_line < self.next_line)
        return [np.array([x] * rows, kind) for x, kind in zip(
            (self.number, self.first_line, self.next_line - 1, self.separators, self.begins, False), (np.int64,) * 4 + (bool,) * 2)]


def record_pieces(separator: bytes):
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, block = ["block_no", "first_line", "last_line", "separators", "begins", "ends"], None
        for batch in batches:
            numbers = batch.column("block_no").to_numpy()
            lines = batch.column("line").cast(pa.large_string())
            cuts = np.flatnonzero(np.diff(numbers)) + 1
            for a, b in zip(np.r_[0, cuts].tolist(), np.r_[cuts, len(numbers)].tolist()):
                if a == b:
                    continue
                if block is None or block.number != numbers[a]:
                    if block:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in block.unfinished()], names)
                    block = Block(int(numbers[a]), batch.column("next_line")[a].as_py(), batch.column("is_open")[a].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in block.records(lines.slice(a, b - a), separator)], names)
        if block:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in block.unfinished()], names)

    return rebuild


def text_records(spark: SparkSession, path: str, separator: str, one_text: bool = False) -> DataFrame:
    """Records of the text files under ``path``: ``file``, ``first_line``, ``last_line`` (from 1),
    ``fields`` and ``unclosed`` (a quote is open at the end of the text). Lines end at LF only.
    With ``one_text`` the files are the parts of one text, in name order, and ``file`` is ``path``."""
    part = F.col("_metadata.file_path")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), (F.lit(path) if one_text else part).alias("text"), part.alias("part"),
        F.col("_metadata.file_block_start").alias("start"))
    # A row for each block that one task reads: about a millionth of the text, and safe to broadcast.
    blocks = stage_table(chained_blocks(lines), scratch_path(spark, "text-blocks"))
    placed = lines.join(F.broadcast(blocks), ["text", "part", "start"]).select("block_no", "next_line", "is_open", "line")
    pieces = stage_table(placed.mapInArrow(record_pieces(separator.encode()), PIECES), scratch_path(spark, "records"))
    pieces = pieces.join(F.broadcast(blocks.select("block_no", F.col("text").alias("file"))), "block_no")

    whole = F.col("begins") & F.col("ends")
    so_far = Window.partitionBy("file").orderBy("first_line")
    joined = (pieces.filter(~whole).withColumn("record", F.sum(F.col("begins").cast("int")).over(so_far)).groupBy("file", "record")
              .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"), F.sum("separators").alias("separators"),
                   F.bool_or("ends").alias("ends")))
    columns = ["file", "first_line", "last_line", (F.col("separators") + 1).cast("int").alias("fields"), (~F.col("ends")).alias("unclosed")]
    return pieces.filter(whole).select(*columns).unionByName(joined.select(*columns))
