import random
import re

import numpy as np

from kestrel.llm import near_duplicates as near


def shingles(text):
    found = re.findall(r"\w+", (text or "").lower())
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_links_and_classes_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"word{rng.randrange(10_000)}" for _ in range(120)]
    texts = [None, "", "...", "a b", "A  b!", " ".join(base), " ".join(base).upper()]
    for k in range(60):  # copies with more and more changed words
        changed = list(base)
        for _ in range(k // 12):
            changed[rng.randrange(len(changed))] = f"new{rng.randrange(10_000)}"
        texts.append(" ".join(changed))
    texts += [" ".join(f"word{rng.randrange(10_000)}" for _ in range(50)) for _ in range(20)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    sets = [shingles(t) for t in texts]
    words = [tuple(re.findall(r"\w+", (t or "").lower())) for t in texts]
    first = {i: words.index(w) if w else i for i, w in enumerate(words)}
    different = sorted(set(first.values()))
    linked = {i: [j for j in different if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in different}

    def reached(i):
        seen, waiting = {i}, [i]
        while waiting:
            new = set(linked[waiting.pop()]) - seen
            seen |= new
            waiting += new
        return min(seen)

    monkeypatch.setattr(near, "TILE_TEXTS", 16)
    found = near.near_duplicates(spark.createDataFrame([*rows, (None, "a b", "x")], "doc_id long, text string, size string"))
    assert ({r.doc_id: (r.class_id, r.text_id, r.n_links) for r in found.collect()}
            == {i: (reached(first[i]), first[i], len(linked[first[i]])) for i in range(len(texts))})
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rows_that_share_an_id_keep_their_own_links(spark):
    rng = random.Random(6)
    texts = [[f"word{rng.randrange(10_000)}" for _ in range(100)] for _ in range(8)]
    rows = [(1, " ".join(t)) for t in texts] + [(10 + k, " ".join([*t, "more"])) for k, t in enumerate(texts)]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.text_id, r.n_copies, r.n_links) for r in found) == (
        [(1, 1, 1, 1, 1)] * 8 + [(10 + k, 1, 10 + k, 1, 1) for k in range(8)])


def test_groups_share_the_limits_of_the_pruning(monkeypatch):
    worked_out = []
    monkeypatch.setattr(near, "comb", lambda n, k, comb=near.comb: worked_out.append(n) or comb(n, k))
    hashes = np.stack([near.minhash(np.arange(start, start + 50, dtype=np.uint64) * near.ODD) for start in (0, 1, 500)])
    sizes, one_tile = np.full(3, 50), np.zeros(3, int)
    found = [near.candidate_pairs(hashes, sizes, one_tile, 0.77) for _ in range(2)]
    assert [[x.tolist() for x in pairs] for pairs in found] == [[[0], [1]]] * 2
    once = len(worked_out)
    near.candidate_pairs(hashes, sizes, one_tile, 0.77)
    assert 0 < once == len(worked_out)
