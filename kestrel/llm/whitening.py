"""Whitening of embeddings by an exact characteristic polynomial.

Vectors become integers, so their scatter matrix is exact however many rows there are. Its
eigenvalues are the roots of its characteristic polynomial:

* Spark tasks compute the polynomial modulo many primes, by Hessenberg reduction; Chinese
  remaindering joins the residues to the integer coefficients.
* All roots are real, so the changes of sign among the coefficients of p(x + a) count the roots
  above a. That isolates them, and bisection gives as many digits as wanted.
* Inverse iteration in fixed-point arithmetic finds the vectors that a root's null space holds.

Only sums over all rows reach the driver: their size depends on the length of the vectors.
"""

from collections.abc import Iterator
from math import isqrt, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.nearest import EXACT, matrix, whole_vectors
from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table

SCALE = 64
COMPONENTS = 32
#: Binary digits of a root, counted from the largest possible one, and of the arithmetic that uses it.
ROOT_BITS, WORK_BITS = 128, 320
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def is_prime(n: int) -> bool:
    """Miller-Rabin test; these bases decide it for all numbers below 3.2e9."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, (n - 1) >> twos, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(bits: float) -> list[int]:
    """Enough primes below 2**31 for their product to have more than ``bits`` binary digits."""
    found, at = [], 2**31 - 1
    while bits >= 0:
        if is_prime(at):
            found.append(at)
            bits -= log2(at)
        at -= 2
    return found


def polynomial_modulo(rows: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, from the constant up, of det(x - A) modulo a prime."""
    h, d = rows.copy() % p, len(rows)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(1)) % p
    # Each leading block's polynomial follows from those of the smaller blocks.
    found = np.zeros((d + 1, d + 1), np.int64)
    found[0, 0] = 1
    for k in range(d):
        new = np.r_[0, found[k, :-1]] - h[k, k] * found[k] % p
        product = 1
        for i in range(k - 1, -1, -1):
            product = product * int(h[i + 1, i]) % p
            new -= int(h[i, k]) * product % p * found[i] % p
        found[k + 1] = new % p
    return found[d]


def characteristic_polynomial(spark: SparkSession, rows: list[list[int]]) -> list[int]:
    """Integer coefficients, from the constant up, of det(x - A) for a positive semidefinite A."""
    d, trace = len(rows), sum(rows[i][i] for i in range(len(rows)))
    # The coefficients' sizes add up to the product of 1 + root, at most (1 + trace / d)**d.
    primes = primes_for(d * log2(1 + trace // d + 1) + 2)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array(rows, object)
        for batch in batches:
            moduli = batch.column("p").to_pylist()
            found = [polynomial_modulo((whole % p).astype(np.int64), p) for p in moduli]
            yield pa.RecordBatch.from_arrays([pa.array(moduli, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["p", "residues"])

    table = spark.createDataFrame([(p,) for p in primes], "p long")
    product = 1
    for p in primes:
        product *= p
    coefficients = [0] * (d + 1)
    for p, found in table.mapInArrow(residues, "p long, residues array<long>").collect():
        factor = product // p * pow(product // p, -1, p)
        coefficients = [c + r * factor for c, r in zip(coefficients, found)]
    return [(c + product // 2) % product - product // 2 for c in coefficients]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots are greater than ``a``, if all are real: the changes of sign of p(x + a)."""
    shifted = polynomial.copy()
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += a * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def value_sign(polynomial: list[int], a: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * a + c
    return (value > 0) - (value < 0)


def positive_roots(polynomial: list[int], bits: int, count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots, falling, and how often each occurs. A root r is given
    as the largest integer below r * 2**bits; roots that agree in that are one."""
    d = len(polynomial) - 1
    scaled = [c << (bits * (d - k)) for k, c in enumerate(polynomial)]
    top = 1 << max(1, (-scaled[d - 1]).bit_length())  # the sum of all roots
    found, open_ends = [], [(0, top, roots_above(scaled, 0), 0)]
    while open_ends and sum(m for _, m in found) < count:
        low, high, above_low, above_high = open_ends.pop()  # the highest interval left
        inside = above_low - above_high
        if not inside:
            continue
        if inside == 1 and (sign := value_sign(scaled, high)):  # isolated: the sign tells the side
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if value_sign(scaled, middle) in (0, sign) else (middle, high)
            found.append((low, 1))
        elif high - low == 1:
            found.append((low, inside))
        else:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            open_ends += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_vectors(rows: list[list[int]], root: int, bits: int, count: int) -> np.ndarray:
    """``count`` orthonormal vectors that A - root / 2**bits takes (almost) to zero."""
    d, one = len(rows), 1 << WORK_BITS
    a = np.array([[x << WORK_BITS for x in row] for row in rows], object)
    a[np.arange(d), np.arange(d)] -= root << (WORK_BITS - bits)
    # Starts that no eigenvector is likely to be at right angles to.
    x = np.array([[int(v) << WORK_BITS for v in row] for row in np.random.default_rng(0).integers(1, 2**20, (d, count))], object)
    order = np.arange(d)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors = a[k + 1:, k] * one // a[k, k]
        a[k + 1:, k + 1:] -= factors[:, None] * a[k, k + 1:] // one
        a[k + 1:, k] = factors
    for _ in range(3):
        x = x[order]
        for k in range(d):
            x[k + 1:] -= a[k + 1:, k][:, None] * x[k] // one
        for k in reversed(range(d)):
            x[k] = x[k] * one // a[k, k]
            x[:k] -= a[:k, k][:, None] * x[k] // one
        for j in range(count):  # at right angles to the vectors before it, and of length one
            for i in range(j):
                x[:, j] -= int((x[:, i] * x[:, j]).sum() // one) * x[:, i] // one
            x[:, j] = x[:, j] * one // max(1, isqrt(int((x[:, j] ** 2).sum())))
    return np.array([[float(int(v) / one) for v in row] for row in x])


def sums_of_products(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the vectors' entries, and of the products of every two, as Python integers."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            v = matrix(batch.column("vector"))
            v = np.column_stack([np.ones(len(v), np.int64), v])
            largest = float(np.abs(v.astype(np.float64)).max())
            if largest**2 * len(v) < EXACT:
                products = (v.T.astype(np.float64) @ v.astype(np.float64)).astype(np.int64).astype(object)
            else:
                products = v.T.astype(object) @ v.astype(object)
            total = products if total is None else total + products
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(x) for x in total[i, j]])], ["i", "j", "s"])

    found = rows.mapInArrow(partial, "i int, j int, s string").groupBy("i", "j").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()
    d = max(r["j"] for r in found)
    whole = np.zeros((d + 1, d + 1), object)
    for i, j, s in found:
        whole[i, j] = whole[j, i] = int(s)
    return whole[0, 1:], whole[1:, 1:]


def components(spark: SparkSession, scatter: np.ndarray, count: int) -> tuple[np.ndarray, list[float]]:
    """The ``count`` components of the largest positive roots, as columns, and the roots."""
    rows = [[int(x) for x in row] for row in scatter]
    trace = sum(rows[i][i] for i in range(len(rows)))
    if not trace:
        return np.zeros((len(rows), 0)), []
    bits = max(0, ROOT_BITS - trace.bit_length())
    roots = positive_roots(characteristic_polynomial(spark, rows), bits, count)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_pylist()
            found = [null_vectors(rows, roots[i][0], bits, roots[i][1]).ravel() for i in places]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(found, pa.list_(pa.float64()))], ["place", "vectors"])

    table = spark.createDataFrame([(i,) for i in range(len(roots))], "place int").repartition(len(roots))
    solved = sorted(table.mapInArrow(solve, "place int, vectors array<double>").collect())
    vectors = np.column_stack([np.array(v).reshape(len(rows), -1) for _, v in solved])
    return vectors[:, :count], [r / 2**bits for r, m in roots for _ in range(m)][:count]


def project(vectors: np.ndarray, n: int, sums: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n * vector - sums, exact, and its products with the weights."""
    centred = vectors * n - sums
    return centred, centred.astype(np.float64) @ weights


def identity_error(rows: DataFrame, n: int, sums: np.ndarray, weights: np.ndarray) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    k = weights.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if batch.num_rows:
                white = np.column_stack([np.ones(batch.num_rows), project(matrix(batch.column("vector")), n, sums, weights)[1]])
                total += white.T @ white
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "s"])

    whole = np.zeros((k + 1, k + 1))
    for i, j, s in rows.mapInArrow(partial, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s")).collect():
        whole[i, j] = s
    mean = whole[0, 1:] / n
    return float(np.abs(whole[1:, 1:] / n - np.outer(mean, mean) - np.eye(k)).max())


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """``vectors`` (vec_id, embedding) in uncorrelated components of variance one, by falling
    eigenvalue: a row for each vector and component, with the component's ``explained`` share
    of the variance, the vector's ``deviation`` from the mean (the sum of squares of n times
    it; null beyond 64 bits) and the ``identity_error`` of all.

    Entries count as floor(64 * entry). Rows with a null id, a null or empty vector, or null or
    non-finite entries are left out, as are vectors of other than the most usual length.
    Repeated rows count once each. A direction without variance is no component, so equal
    vectors, a single one or none give no rows."""
    spark = vectors.sparkSession
    rows = stage_table(whole_vectors(vectors, SCALE), scratch_path(spark, "whole-vectors"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], RESULT)
    length, n = lengths[0]
    rows = rows.filter(F.size("vector") == length)
    sums, products = sums_of_products(rows)
    # n**2 times the covariance; a common offset of all entries doesn't change it.
    scatter = products * n - np.outer(sums, sums)
    found, roots = components(spark, scatter, count)
    if not roots:
        return spark.createDataFrame([], RESULT)
    sums = sums.astype(np.int64)
    weights = found / np.sqrt(roots)
    error, trace = identity_error(rows, n, sums, weights), float(sum(scatter.diagonal()))
    explained = np.array(roots) / trace

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(roots)
        for batch in batches:
            centred, white = project(matrix(batch.column("vector")), n, sums, weights) if batch.num_rows else (np.zeros((0, 1), np.int64), np.zeros((0, k)))
            fits = (centred.astype(np.float64) ** 2).sum(1) < 2.0**63
            deviation = pa.array((centred**2).sum(1), mask=~fits)
            row = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1), batch.num_rows), pa.int32()), pa.array(np.full(len(row), n)),
                 deviation.take(pa.array(row)), pa.array(white.ravel()), pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(result, RESULT)
