"""Periodic runs: stretches of words that repeat with a period, found by internal pattern matching.

A run with period q holds, among its words that recur q words later, a whole block of a
power-of-two length close to q that starts at a multiple of that length. So for every such
block it's enough to ask where its words occur next, within a window set by its length.

* All texts of a chunk are sorted as one suffix array, by doubling: the ranks of each step tell
  which blocks are equal, and which stretch of the array starts with a block.
* A wavelet tree over the array answers how many places of a stretch lie before a word, and so
  which place comes next (range successor).
* The places of a block within a window no longer than the block are evenly spaced. First,
  last and number therefore give them all; their distances from the block are the periods to try.
* Each period is tried by extending the match in both directions, with the ranks of the doubling.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: A run has at least this many words, and at least two periods.
MIN_LENGTH = 12
#: Bytes of text that are sorted together; a longer text is sorted alone.
CHUNK_BYTES = 1_000_000


def ranks_by_doubling(symbols: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: the place of the first suffix, in sorted order, whose first 2**k symbols
    are those of suffix i. Ends when all suffixes are told apart."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.r_[True, symbols[order][1:] != symbols[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, tied, length = [rank.astype(np.int32)], order[~(first & np.r_[first[1:], True])], 1
    while len(tied):
        ahead = tied + length
        follows = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + follows
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        old, place = rank[tied], np.arange(len(tied))
        first = np.r_[True, key[1:] != key[:-1]]
        group = np.maximum.accumulate(np.where(first, place, 0))
        old_group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        rank[tied] = old + group - old_group
        levels.append(rank.astype(np.int32))
        tied, length = tied[~(first & np.r_[first[1:], True])], 2 * length
    return levels


class WaveletTree:
    """Order statistics of stretches ``[low, high)`` of an array of the numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            is_zero = (values >> bit) & 1 == 0
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[is_zero], values[~is_zero]])
        self.length = len(values)

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers of each stretch are below ``limit``."""
        limit, found = np.minimum(limit, self.length), np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = (limit >> bit) & 1 == 1
            a, b = zeros[low], zeros[high]
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number of each stretch that k others are below."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            found += np.where(one, 1 << bit, 0)
            k = np.where(one, k - (b - a), k)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found


def candidates(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods to try: every block, with its distances from where it occurs again."""
    n = len(levels[0])
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    tree = WaveletTree(suffixes)
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, rank in enumerate(levels[1:], 1):
        size = 1 << k
        blocks = np.arange(0, n, size)
        low = rank[blocks].astype(np.int64)
        is_first = np.zeros(n + 1, bool)
        is_first[rank] = is_first[n] = True
        firsts = np.flatnonzero(is_first)
        high = firsts[np.searchsorted(firsts, low, "right")]
        again = high - low > 1
        blocks, low, high = blocks[again], low[again], high[again]
        # The shortest blocks serve all periods below 7: a run of twelve words holds one even so.
        for nearest in range(1 if size == 2 else 2 * size - 1, 4 * size - 1, size):
            before = tree.count_below(low, high, blocks + nearest)
            number = tree.count_below(low, high, blocks + nearest + size) - before
            some = number > 0
            a, b, at, before, number = low[some], high[some], blocks[some], before[some], number[some]
            first, last = tree.smallest(a, b, before), tree.smallest(a, b, before + number - 1)
            spacing = (last - first) // np.maximum(number - 1, 1)
            step = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            places.append(np.repeat(at, number))
            periods.append(np.repeat(first - at, number) + step * np.repeat(spacing, number))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all runs, by start, then period."""
    if len(symbols) < MIN_LENGTH:
        return (np.zeros(0, np.int64),) * 3
    levels = ranks_by_doubling(symbols)
    left, period = candidates(levels)
    right, n = left.copy(), len(symbols)
    for k in reversed(range(len(levels))):
        rank, size = levels[k], 1 << k
        ahead = right + period
        right += size * ((ahead < n) & (rank[right] == rank[np.minimum(ahead, n - 1)]))
        behind = left - size
        left -= size * ((behind >= 0) & (rank[behind] == rank[behind + period]))
    end = right + period
    whole = end - left >= np.maximum(MIN_LENGTH, 2 * period)
    start, end, period = left[whole], end[whole], period[whole]
    # Multiples of a period describe the same stretch; the smallest one counts.
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def runs_of_texts(texts: pa.Array) -> pa.StructArray:
    """``runs`` and ``collapsed`` of each text; all are sorted together."""
    split = pc.ascii_split_whitespace(texts)
    offsets, words = split.offsets.to_numpy(), split.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    offsets = np.r_[0, np.cumsum(is_word.to_numpy(zero_copy_only=False))][offsets - offsets[0]]
    words = words.filter(is_word)
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    # Words of different texts are different symbols, so no run crosses from one to the next.
    start, end, period = find_runs(text * (numbers.max(initial=0) + 1) + numbers)

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    keep = np.cumsum(change[:-1]) == 0
    left = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(keep)][offsets], pa.int32()), words.filter(pa.array(keep)).cast(pa.string()))
    owner = text[start] if len(start) else start
    runs = pa.StructArray.from_arrays([pa.array(start - offsets[owner]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    of_text = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(of_text, runs), pc.binary_join(left, " ")], ["runs", "collapsed"])


def runs_column(text: Column) -> Column:
    """``struct<runs:array<struct<start,length,period>>, collapsed>`` of a text: its periodic runs,
    counted in words from 0, and its words joined by single spaces, with one period left of
    each run. Words are separated by ASCII white space; null texts have none."""
    @arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def find(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        chunk = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // CHUNK_BYTES
        cuts = np.flatnonzero(np.diff(chunk)) + 1
        return pa.concat_arrays([runs_of_texts(texts[a:b]) for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(texts)])])

    return find.asNondeterministic()(text)  # else Spark may run it once per use


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Repetition within each of ``documents`` (doc_id, text): ``n_runs``; ``start``, ``length``,
    ``period`` and ``exponent_milli`` (a thousand times length by period) of the longest run, null
    without one; digests of all runs and of the text without its repeats. Empty and null texts
    have no runs; every row is treated by itself."""
    longest = F.element_at(F.array_sort(F.transform("r.runs", lambda run: F.struct(
        -run["length"], run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length")))), 1)
    lines = F.array_join(F.transform("r.runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    found = (documents.select("doc_id", runs_column(F.col("text")).alias("r"))
             .select("doc_id", F.size("r.runs").cast("long").alias("n_runs"), F.when(F.size("r.runs") > 0, longest).alias("longest"),
                     F.sha2(F.when(F.size("r.runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                     F.sha2("r.collapsed", 256).alias("collapsed_sha256")))
    return found.select("doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
                        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
