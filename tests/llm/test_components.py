import random

from kestrel.llm.components import connected_components


def components(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    return sorted(map(tuple, found.collect()))


def test_matches_a_search_on_random_graphs_paths_and_stars(spark):
    rng = random.Random(3)
    path = list(range(1000, 1040))
    rng.shuffle(path)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += list(zip(path, path[1:])) + [(2000, n) for n in range(2001, 2100)] + [(5, 5), (7, 7), (2001, 2000)]
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = []
    for node in near:
        seen, waiting = {node}, [node]
        while waiting:
            new = near[waiting.pop()] - seen
            seen |= new
            waiting += new
        expected.append((node, min(seen)))
    assert components(spark, edges) == sorted(expected)


def test_no_edges(spark):
    assert components(spark, []) == []
