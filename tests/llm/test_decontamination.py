import re

from kestrel.llm.decontamination import find_contamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x7f" else c for c in text or ""))


def overlap(text, items):
    """Words hit and items found, by trying every place."""
    found, hit, names = words(text), set(), set()
    for item, wording in items:
        wanted = words(wording)
        n = min(10, len(wanted))
        stretches = {tuple(wanted[k:k + n]) for k in range(len(wanted) - n + 1)} if n else set()
        for k in range(len(found) - n + 1):
            if n and tuple(found[k:k + n]) in stretches:
                hit |= set(range(k, k + n))
                names.add(str(item))
    return len(found), len(hit), sorted(names)


def test_equals_brute_force(spark):
    long = " ".join(f"w{k}" for k in range(40))
    items = [(1, long), (2, long), (10, "Über  den Wolken"), (11, "w3 w4 w5 w6 w7 w8 w9 w10 w11 W12 zzz"), (12, None), (13, ""), (14, "..."), (15, "one")]
    texts = [None, "", "?!", "ÜBER den wolken", "über DEN-wolken über den wolken", long, long.upper(), long[20:90] + " x " + long[:60], "w1 " * 30,
             " ".join(f"w{k}" for k in range(3, 12)), "someone one", long, "x y " * 20_000 + long]
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, items string")
    benchmark = spark.createDataFrame([*items, (None, "x y")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(documents, benchmark).collect()}
    assert found == {i: overlap(t, items) for i, t in enumerate(texts)}
    assert {r.n_hit for r in find_contamination(documents, benchmark.limit(0)).collect()} == {0}
    assert find_contamination(documents.limit(0), benchmark).collect() == []
