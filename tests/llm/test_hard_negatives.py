"""Hard negatives against brute force over small made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from romcat.llm.hard_negatives import SortedLists, mine_hard_negatives


def _brute_force(rows, anchors):
    usable = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for a in filter(anchors, usable):
        label, v = usable[a]
        score = {i: sum(x * y for x, y in zip(v, w, strict=True)) for i, (_, w) in usable.items() if len(w) == len(v)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and usable[i][0] == label][:5]:
            hard = [i for i in order if usable[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:5], 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("romcat.llm.hard_negatives.BLOCK", 150)
    monkeypatch.setattr("romcat.llm.hard_negatives.SLICE", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    # Coarse components give many equal scores.
    rows = [(i, (np.round(4 * (centres[i % 4] + rng.normal(size=6) * 0.4)) / 8).tolist(), i % 3) for i in range(600)]
    odd = [(700, None, 1), (710, [1.0, None] * 3, 1), (720, [float("nan")] * 6, 1), (730, rows[3][1], None), (740, [0.0] * 6, 1),
           (750, [1.0, 2.0], 1), (760, [], 1), (770, [float("inf")] * 6, 2), (None, rows[4][1], 1), (780, [1.0, 1.9], 2), (790, [1.0, 2.1], 1)]
    docs = spark.createDataFrame([*rows, *odd, rows[10]], "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("clash"))
    got = mine_hard_negatives(docs, F.col("vec_id") % 10 == 0)
    want = _brute_force([*rows, *odd], lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500
    assert mine_hard_negatives(docs.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_lists_are_read_only_as_far_as_needed():
    rng = np.random.default_rng(6)
    rows = np.floor(rng.exponential(size=(2000, 3)) ** 3 * 100).astype(np.int64)
    lists, anchor = SortedLists(rows), np.array([5, 0, 1])
    places, scores = lists.best(anchor, np.ones(2000, bool), [(0, 2**62)], 5)
    assert sorted(scores)[-5:] == sorted(rows @ anchor)[-5:] and lists.accessed < 500
