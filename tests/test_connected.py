"""Connected components against a plain union-find, on graphs built here."""

import random

from romcat.operators.components import game_groups
from romcat.operators.connected import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    return {x: find(x) for x in parent}


def test_random_graph_with_loops_nulls_and_repeats(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    edges += [(9, 9), (None, 4), (4, None), edges[0], edges[0][::-1]]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == _expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_chain_whose_names_rise_and_fall(spark):
    """1,000 games in one chain, each sharing a ROM with the next."""
    order = [*range(0, 1000, 2), *range(999, 0, -2)]
    rows = []
    for place, name in enumerate(order):
        for link in (place, place + 1):
            rows.append(("a.dat", f"game {name:04}", f"{link:032x}"))
    rows.append(("b.dat", "alone", None))
    got = game_groups(spark.createDataFrame(rows, "dat_filename string, game_name string, md5 string")).collect()
    assert len(got) == 1001
    assert {(r.group_game_name, r["size"]) for r in got} == {("game 0000", 1000), ("alone", 1)}
