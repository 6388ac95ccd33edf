"""Covered catalogue documents, against a comparison of all pairs of made-up ones."""

import random

from romcat.jobs.documents import redundant_catalogs
from romcat.operators.redundancy import redundant_documents


def _covered(sets, unknown):
    best = {}
    for a, mine in sets.items():
        if a in unknown:
            continue
        over = [(-len(its), b) for b, its in sets.items() if mine < its or (mine == its and b < a)]
        if over:
            best[a] = (len(mine), min(over)[1], -min(over)[0])
    return best


def test_covered_documents_equal_brute_force(spark):
    rng = random.Random(7)
    rows, sets, unknown = [], {}, set()
    for i in range(80):
        path = f"{rng.choice('aBé')}/{i}"
        for _ in range(rng.randrange(1, 7)):
            k = rng.choice([0, 1, 1, 2, 3, 4, 5, 6])
            size = None if k == 3 else k
            md5 = None if k == 0 else rng.choice([f"ab{k}", f" AB{k} "])
            rows += [(path, size, rng.choice([None, ""]), md5, "", f"name {i}")] * rng.choice([1, 2])
            sets.setdefault(path, set()).add(k)
            if k == 0:
                unknown.add(path)
    table = spark.createDataFrame(rows, "path string, size long, crc string, md5 string, sha1 string, rom_name string")
    got = {r.path: (r.entries, r.covered_by, r.covering_entries) for r in redundant_documents(table).collect()}
    assert got == _covered(sets, unknown) and len(got) > 20
    assert redundant_documents(table.limit(0)).count() == 0


def test_covering_documents_stay(spark, data_dir):
    found = redundant_catalogs(spark, f"{data_dir}/sf0.001").collect()
    assert not {r.path for r in found} & {r.covered_by for r in found}
