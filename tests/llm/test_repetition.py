import hashlib
import random
import re

import numpy as np

from kestrel.llm import repetition


def brute_force(words):
    """All runs, by trying every period at every place."""
    n, best = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            k = i
            while k + q < n and words[k] == words[k + q]:
                k += 1
            if k > i and k + q - i >= max(12, 2 * q):
                best.setdefault((i, k + q), q)
            i = k + 1
    return sorted((a, b - a, q) for (a, b), q in best.items())


def collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def sample(rng):
    kind = rng.randrange(4)
    words = [rng.choice("ab" if kind else "abcdefgh") for _ in range(rng.randrange(120))]
    if kind > 1:  # a repeated stretch, with a change now and then
        unit = [rng.choice("abcd") for _ in range(rng.randrange(1, 40))]
        words[rng.randrange(len(words) + 1):0] = (unit * 9)[:rng.randrange(2, 200)]
        if kind == 3 and words:
            words[rng.randrange(len(words))] = "z"
    return words


def test_equals_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(sample(rng)) for _ in range(400)] + [None, "", " \n ", "x " * 1500, " a b\tc\x1cd  e " * 30, "y " * 11, "y\n" * 12]
    texts += [texts[7]]
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, runs int, r int")
    rows = {r.doc_id: r for r in repetition.periodic_runs(documents).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words)
        row, longest = rows[i], min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest), (i, text)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()
    assert repetition.periodic_runs(documents.limit(0)).collect() == []


def test_wavelet_tree_gives_counts_and_successors():
    rng = np.random.default_rng(2)
    values = rng.permutation(100)
    tree = repetition.WaveletTree(values)
    low = rng.integers(0, 100, 300)
    high, limit = rng.integers(low, 101), rng.integers(0, 120, 300)
    below = tree.count_below(low, high, limit)
    assert below.tolist() == [sum(values[a:b] < x) for a, b, x in zip(low, high, limit)]
    more = below < high - low
    found = tree.smallest(low[more], high[more], below[more])
    assert found.tolist() == [min(v for v in values[a:b] if v >= x) for a, b, x in zip(low[more], high[more], limit[more])]
