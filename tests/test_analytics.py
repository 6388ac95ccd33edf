"""Jobs without plain-SQL answers, checked against brute force or their error bounds."""

import os
from collections import defaultdict

import duckdb
import pytest

from romcat.jobs import catalog
from tests.conftest import dataset_dirs
from tests.oracle import duck


def _norm_md5(v):
    if v is None:
        return None
    v = v.strip().lower()
    return v or None


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_game_groups_match_union_find(spark, tables_dir):
    rows = duckdb.connect().execute(
        f"SELECT filename, game_name, md5 FROM read_parquet('{tables_dir}/rom_chunks.parquet')").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_md5 = defaultdict(list)
    for f, g, m in rows:
        if g is None:
            continue
        parent.setdefault((f, g), (f, g))
        if _norm_md5(m):
            by_md5[_norm_md5(m)].append((f, g))
    for games in by_md5.values():
        for other in games[1:]:
            a, b = find(games[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for game in parent:
        members[find(game)].append(game)

    def utf8(key):
        return tuple(s.encode("utf-8") for s in key)

    expected = {}
    for group in members.values():
        rep = min(group, key=utf8)
        for game in group:
            expected[game] = (rep, len(group))
    got = {(r.dat_filename, r.game_name): ((r.group_dat_filename, r.group_game_name), r.size)
           for r in catalog.shared_rom_game_groups(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_approx_distinct_within_five_percent(spark, tables_dir):
    exact = dict(duck(tables_dir).execute(
        "SELECT platform, count(DISTINCT nullif(lower(trim(md5)), '')) FROM rom_chunks GROUP BY platform").fetchall())
    got = {r.platform: r.distinct_md5 for r in catalog.approx_distinct_md5_by_platform(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n


@pytest.mark.parametrize("tables_dir", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_approx_quantiles_within_rank_error(spark, tables_dir):
    sizes = defaultdict(list)
    for p, s in duck(tables_dir).execute("SELECT platform, size FROM rom_chunks").fetchall():
        sizes[p].append(s)
    got = {r.platform: (r.p50, r.p95) for r in catalog.approx_size_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(sizes)
    for p, values in sizes.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.95), got[p]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (p, q, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (p, q, v)


def test_game_groups_on_a_long_chain(spark):
    from romcat.operators.components import game_groups
    from romcat.schema import CATALOG_SCHEMA

    # Made-up catalogue: game k shares one ROM hash with game k+1, and the
    # smallest name sits at the far end of the chain.
    n = 120
    rows = []
    for k in range(n):
        name = f"{n - 1 - k:03d}"
        for h in (k, k + 1):
            rows.append(("chain.dat", "P", "C", name, name, None, "", f"r{h}", 1, "", f"{h:032x}", "", "good", ""))
    rows.append(("chain.dat", "P", "C", "alone", "alone", None, "", "x", 1, "", None, "", "good", ""))
    got = {(r.game_name, r.group_game_name, r.size) for r in game_groups(spark.createDataFrame(rows, CATALOG_SCHEMA)).collect()}
    assert got == {(f"{i:03d}", "000", n) for i in range(n)} | {("alone", "alone", 1)}
