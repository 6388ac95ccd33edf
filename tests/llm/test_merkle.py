"""Merkle manifests against a plain computation over small made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from romcat.llm.merkle import folded, leaf_digest, proof_digest, write_manifest


def _hash(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _tree(leaves):
    """The root, and for each leaf its siblings level by level."""
    nodes, members, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append([nodes[j] for j in run if j != i])
        nodes, members = [_hash(*(nodes[i] for i in run)) for run in runs], [sum((members[i] for i in run), []) for run in runs]
    return nodes[0], paths


def _field(x):
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"b": 300, None: 17, "ä": 1, "a": 16}, {f"s{i:03}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(10 * i, g, f"Text {i} é" if i % 7 else None) for g, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "no key"), (10, "a", "Text"), (10, "a", "Text")]
    groups = {}
    for doc, group, text in rows:
        groups.setdefault(group, []).append((doc is not None, doc or 0, _hash(*map(_field, (doc, group, text)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([x[-1] for x in sorted(groups[g])]) for g in order}
    root, tops = _tree([trees[g][0] for g in order])
    want = []
    for top, g in zip(tops, order, strict=True):
        for (_, _, leaf), path in zip(sorted(groups[g]), trees[g][1], strict=True):
            want.append((leaf, trees[g][0], root, _hash(*(x for level in [*path, *top] for x in level)), root))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaves = docs.withColumn("leaf", leaf_digest(*map(F.col, docs.columns))).withColumn("place", F.lit("clash"))
    manifest = write_manifest(leaves)
    proofs = manifest.proofs()
    got = proofs.select("leaf", "subroot", "root", proof_digest("proof"), folded("leaf", "proof")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert {r.place for r in proofs.collect()} == {"clash"}
    some = manifest.proofs("row.doc_id = 10").select("leaf", proof_digest("proof")).collect()
    assert sorted(map(tuple, some)) == sorted((x[0], x[3]) for x in want if x[0] in {r.leaf for r in some})
    assert len(some) == sum(r[0] == 10 for r in rows)
    assert proofs.filter(folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0


def test_no_rows(spark):
    manifest = write_manifest(spark.createDataFrame([], "doc_id long, source string, leaf string"))
    assert manifest.root is None and manifest.proofs().count() == 0
