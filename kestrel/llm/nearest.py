"""Exact top-k search by inner product: a Voronoi join.

Some of the vectors serve as pivots, more of them in larger tables. Every vector belongs to
the cell of its nearest pivot, and each cell is summed up by its size and radius. For a query
q and a cell with pivot p and radius r, no score exceeds ``q.p + |q| r`` and none is below
``q.p - |q| r``. These bounds and the pivots' own scores promise k results of some height,
which rules out all cells that can't reach it.

Neighbouring cells are bundled to regions of data and to groups of queries, both of bounded
size; a cell with a large part of all vectors is spread over several. A group meets a region
in one task, which receives only the cells that some query of the group needs, and solves
them exactly. Vectors without any clusters leave nothing to rule out; each group then meets
all data, which is the plain blocked product.

Scores are integers and exact. Rows with a null id, a null or empty vector, or null or
non-finite components take no part; vectors of other than the most usual length neither.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table

#: Pivots: the square root of the number of vectors, within these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 32, 1024
#: Vectors compared with all pivots at once.
SLICE_ROWS = 1024
#: Vectors of one cell, and queries, that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096
#: Above this, sums of products may not be exact as floating-point numbers.
EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * component) of every vector that takes part."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("v") > 0) & F.forall("v", finite))
    return rows.select("vec_id", F.transform("v", lambda x: F.floor(scale * x)).alias("vector"))


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as an int64 matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where all sums stay exact, else in integers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if largest < EXACT:
        return (queries.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return queries @ rows.T


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Short batches and their vectors as floating-point numbers."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            yield part, matrix(part.column("vector")).astype(np.float64)


def assign(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` with the ``cell`` of their nearest pivot and their ``distance`` from it."""
    norms = (pivots**2).sum(1)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, v in sliced(batches):
            cell = (norms - 2 * v @ pivots.T).argmin(1)
            away = np.linalg.norm(v - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(away)], ["vec_id", "vector", "cell", "distance"])

    return rows.mapInArrow(nearest, "vec_id long, vector array<long>, cell int, distance double")


def needed_cells(q: np.ndarray, pivots: np.ndarray, sizes: np.ndarray, radii: np.ndarray, k: int) -> np.ndarray:
    """For each query and cell, whether the cell may hold one of the query's k best scores."""
    middle, length = q @ pivots.T, np.linalg.norm(q, axis=1)[:, None]
    slack = 1e-9 * length * np.linalg.norm(pivots, axis=1).max() + 1e-6  # for rounding
    reach = length * radii * (1 + 1e-9) + slack
    promised = np.full((len(q), 1), -np.inf)
    if sizes.sum() > k:
        # One vector more than k, since the query itself may be among those counted.
        lower = np.where(sizes > 0, middle - reach, -np.inf)
        order = np.argsort(-lower, axis=1)
        enough = (np.cumsum(sizes[order], axis=1) > k).argmax(1)
        promised = np.take_along_axis(lower, np.take_along_axis(order, enough[:, None], 1), 1)
    if len(pivots) > k:  # pivots are vectors of the table, all different
        promised = np.maximum(promised, np.partition(middle, -k - 1, axis=1)[:, [-k - 1]] - slack)
    return (middle + reach >= promised) & (sizes > 0)


def route(queries: DataFrame, pivots: np.ndarray, sizes: np.ndarray, radii: np.ndarray, k: int) -> DataFrame:
    """Each query with the ``cells`` that may hold one of its k best scores."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, q in sliced(batches):
            needed = [np.flatnonzero(n).astype(np.int32) for n in needed_cells(q, pivots, sizes, radii, k)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(needed, pa.list_(pa.int32()))], ["vec_id", "vector", "bundle", "cells"])

    return queries.mapInArrow(cells, "vec_id long, vector array<long>, bundle int, cells array<int>")


class Bundles:
    """Neighbouring cells put together up to a weight of ``most``; a heavier cell is cut into
    several bundles. Cell c has the bundles from ``first[c]`` to ``last[c]``."""

    def __init__(self, pivots: np.ndarray, weights: np.ndarray, most: int):
        self.first, self.last = np.zeros(len(pivots), int), np.zeros(len(pivots), int)
        count, waiting = 0, [np.arange(len(pivots))]
        while waiting:
            cells = waiting.pop()
            weight = int(weights[cells].sum())
            if len(cells) > 1 and weight > most:  # halve them along their widest dimension
                cells = cells[pivots[cells, pivots[cells].var(axis=0).argmax()].argsort(kind="stable")]
                half = int(np.clip(np.searchsorted(weights[cells].cumsum(), weight / 2), 1, len(cells) - 1))
                waiting += [cells[:half], cells[half:]]
            else:
                self.first[cells] = count
                count += max(1, -(-weight // most))
                self.last[cells] = count - 1

    def of_cell(self, cell: Column) -> Column:
        """All bundles of a cell."""
        return F.sequence(*(F.get(F.lit(list(map(int, ends))), cell) for ends in (self.first, self.last)))

    def of_row(self, cell: Column, key: Column) -> Column:
        """The one bundle of a cell that a row belongs to."""
        every = self.of_cell(cell)
        return F.get(every, F.pmod(F.xxhash64(key), F.size(every)).cast("int"))


def best_of_block(k: int):
    """The k best rows of one block for each query that came to it."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def solve(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return schema.empty_table()
        ids = rows.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], matrix(rows.column("vector"))[order]
        query_ids, wanted = queries.column("vec_id").to_numpy(), matrix(queries.column("vector"))
        out = []
        for at in range(0, len(query_ids), 256):
            scores = products(wanted[at:at + 256], vectors)
            for own, line in zip(query_ids[at:at + 256], scores):
                usable = ids != own
                floor = np.partition(line[usable], -k)[-k] if usable.sum() > k else np.iinfo(np.int64).min
                among = np.flatnonzero(usable & (line >= floor))
                top = among[np.argsort(-line[among], kind="stable")[:k]]  # ids ascend, so ties keep the smaller
                out.append((np.full(len(top), own), ids[top], line[top]))
        return pa.table([np.concatenate(c) for c in zip(*out)], schema=schema)

    return solve


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k vectors with the highest inner product for each row that ``is_query`` (a condition
    on ``vec_id``) selects, among all rows with another id: ``query_id``, ``rank`` from 1,
    ``vec_id``, ``score``. Ties go to the smaller id; repeated rows count once each."""
    spark = vectors.sparkSession
    rows = stage_table(whole_vectors(vectors, scale), scratch_path(spark, "whole-vectors"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not lengths:
        return empty
    rows = rows.filter(F.size("vector") == lengths[0][0])
    wanted = min(MOST_PIVOTS, max(FEWEST_PIVOTS, int(lengths[0][1] ** 0.5)))
    pivots = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id")).select("vector").limit(wanted).collect()], np.float64)
    pivots = np.unique(pivots, axis=0)

    placed = stage_table(assign(rows, pivots), scratch_path(spark, "cells"))
    sizes, asking, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    summary = placed.groupBy("cell").agg(F.count("*"), F.count_if(is_query), F.max("distance"))
    for cell, *found in summary.collect():  # one row a pivot
        sizes[cell], asking[cell], radii[cell] = found
    regions, groups = Bundles(pivots, sizes, BLOCK_ROWS), Bundles(pivots, asking, BLOCK_QUERIES)

    queries = placed.filter(is_query).select("vec_id", "vector", groups.of_row(F.col("cell"), F.col("vec_id")).alias("bundle"))
    routed = stage_table(route(queries, pivots, sizes, radii, k), scratch_path(spark, "routes"))
    needed = stage_table(routed.select("bundle", F.explode("cells").alias("cell")).distinct(), scratch_path(spark, "needed-cells"))
    asked = routed.select("vec_id", "vector", "bundle", F.explode(F.array_distinct(F.flatten(
        F.transform("cells", regions.of_cell)))).alias("region"))
    held = (placed.select("vec_id", "vector", "cell", regions.of_row(F.col("cell"), F.col("vec_id")).alias("region"))
            .join(needed, "cell").select("vec_id", "vector", "bundle", "region"))
    meet = ["bundle", "region"]
    found = (asked.groupBy(*meet).cogroup(held.groupBy(*meet))
             .applyInArrow(best_of_block(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
