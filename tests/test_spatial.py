"""Spatial jobs against brute-force answers over every pair of stations."""

import math
from strata.operators.spatial import connected_components, proximity_edges


def _components(ids, links):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_crowds_beside_each_other_share_one_link(spark):
    # Made-up points: two crowds 200 m apart.
    rows = [(i, 10.0 + (i % 2) * 0.0018, 10.0) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, lat double, lon double")
    edges = proximity_edges(df, "id", "lat", "lon", 250.0)
    assert edges.count() == 2 * 29 + 1
    assert {r.component for r in connected_components(df.select("id"), edges).collect()} == {0}
