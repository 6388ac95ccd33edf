"""Copies of the catalogue made for fast access: sorted for pages, bucketed for checksums."""

import random
import re

from romcat.operators.paging import page
from romcat.plans.hash_index import HashIndex
from romcat.plans.page_index import PageIndex
from romcat.schema import CATALOG_COLUMNS, CATALOG_SCHEMA


def _catalogue(spark, count):
    """Made-up rows with many ties, nulls and repeated rows."""
    rng = random.Random(5)
    rows = []
    for _ in range(count):
        row = dict.fromkeys(CATALOG_COLUMNS)
        row |= {"game_name": rng.choice(["a", "b", None]), "rom_name": f"r{rng.randrange(40)}", "platform": rng.choice("xyz")}
        row |= {"md5": rng.choice([None, "", " AB ", "ab", "cd"])}
        rows.append(tuple(row[c] for c in CATALOG_COLUMNS))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_pages_of_a_sorted_copy(spark, tmp_path):
    catalogue = _catalogue(spark, 500).cache()
    index = PageIndex(spark, str(tmp_path / "pages"), "platform", ascending=False).build(catalogue, rows_per_range=60)
    for limit, offset in ((10, 0), (150, 95), (7, 496), (5, 500), (5, 9000)):
        want = page(catalogue, limit, offset, None, "platform", False)
        assert sorted(index.page(limit, offset).collect(), key=lambda r: r.pos) == sorted(want.collect(), key=lambda r: r.pos)
    # A page inside one range reads only that range.
    plan = index.page(5, 250)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(range#\d+\), \(range#\d+ = \d+\)\]", plan), plan
    empty = PageIndex(spark, str(tmp_path / "empty")).build(catalogue.limit(0))
    assert empty.page(5).count() == 0


def test_lookups_leave_the_indexed_catalogue_in_place(spark, tmp_path):
    catalogue = _catalogue(spark, 200)
    root = str(tmp_path / "md5's")
    HashIndex(spark, "md5_built", root, buckets=4).build(catalogue)
    reopened = HashIndex(spark, "md5_reopened", root, buckets=4).open()
    files = spark.createDataFrame([("1", "ab"), ("2", "ab"), ("3", "ef"), ("4", None), ("5", "")], "path string, md5 string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = reopened.lookup(files)
        assert sorted(r.path for r in found.collect()) == ["1", "2"]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final = plan.split("Initial Plan")[0]
    assert final.count("Exchange hashpartitioning") == 1, final
    assert "Bucketed: true" in final
