import random

from gaslake.llm.components import component_labels


def smallest_reachable(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_chains_stars_and_random_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 300)]  # a long chain
    links += [(1000, 1000 + i) for i in range(1, 200)]  # a hub
    links += [(rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)]
    links = [x for x in links if x[0] != x[1]]
    found = component_labels(spark.createDataFrame(links + links[:50], "a long, b long")).collect()
    assert len(found) == len({r["id"] for r in found})
    assert {r["id"]: r["component"] for r in found} == smallest_reachable(links)


def test_no_links(spark):
    assert component_labels(spark.createDataFrame([], "a long, b long")).collect() == []
