"""Connected components against a union-find."""

import random

from keelson.operators.components import connected_components


def test_components(spark):
    rnd = random.Random(2)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)]
    edges += [(1000 + i, 1001 + i) for i in range(40)] + [(7, 7), (2000, 2000), (None, 3)]  # a chain and odd rows
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    table = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(table, "a", "b").collect()}
    assert got == {x: root(x) for x in parent} | ({3: root(3)} if 3 in got else {})
    assert connected_components(table.limit(0), "a", "b").count() == 0
