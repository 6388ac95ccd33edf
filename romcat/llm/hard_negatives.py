"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

A hard negative has another label than its anchor, but is nearly as close to it as
a positive, a neighbour of the same label.  Components are scaled to whole numbers,
so scores are exact inner products and ties are real ones.

Candidates are dealt into blocks of some thousands.  A block has one sorted list
for each dimension, read from the top where the anchor's component is positive and
from the bottom where it is negative.  Whatever a list shows is scored in full.  No
row still unseen can score more than the threshold, the sum of what the lists show
last.  Reading stops once that is strictly below what every window still needs:
its k-th best score, or its lower end.  The best of all blocks are then merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from romcat.llm.groups import map_groups, written

BLOCK, SLICE = 2000, 10_000
#: Scaled components up to this size keep every score within a long.
LARGEST = 1 << 26


class SortedLists:
    """The candidates of one block, with a sorted list for each dimension."""

    def __init__(self, rows: np.ndarray):
        exact = rows.shape[1] * int(np.abs(rows).max(initial=0)) * LARGEST < 2**53
        self.rows = rows.astype(float if exact else np.int64)
        self.order = np.argsort(-rows, axis=0, kind="stable")
        self.accessed = 0

    def best(self, anchor: np.ndarray, usable: np.ndarray, windows: list[tuple[int, int]], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of usable candidates: among them, for each window (least
        and greatest score), its ``count`` best ones and all that tie with the last."""
        size, anchor = len(self.rows), anchor.astype(self.rows.dtype)
        down, up = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        windows = [x for x in windows if x[0] <= x[1]]
        seen, places, scores = np.zeros(size, bool), np.zeros(0, int), np.zeros(0, int)
        at, depth = 0, 16
        while windows and at < size:
            depth = min(depth, size)
            new = np.zeros(size, bool)
            new[self.order[at:depth, down]] = True
            new[self.order[size - depth : size - at, up]] = True
            if depth == size:
                new[:] = True  # an anchor of zeros reads no list
            found = np.flatnonzero(new & ~seen)
            seen[found] = True
            self.accessed += len(found)
            found = found[usable[found]]
            places = np.append(places, found)
            scores = np.append(scores, (self.rows[found] @ anchor).astype(np.int64))
            last = self.rows[self.order[depth - 1, down], down] @ anchor[down] + self.rows[self.order[size - depth, up], up] @ anchor[up]
            ranked = np.sort(scores)

            def is_open(low: int, high: int) -> bool:
                first, end = np.searchsorted(ranked, low), np.searchsorted(ranked, high, "right")
                return last >= (ranked[end - count] if end - first >= count else low)

            if not any(is_open(*x) for x in windows):
                break
            at, depth = depth, depth * 4
        return places, scores


def _search(rows: list[dict], count: int) -> list[tuple]:
    """For each anchor of a group and each of its windows, the block's best rows."""
    block = [r for r in rows if r["windows"] is None]
    anchors = [r for r in rows if r["windows"] is not None]
    if not block or not anchors:
        return []
    lists = SortedLists(np.array([r["v"] for r in block], np.int64))
    ids, labels = np.array([r["id"] for r in block]), np.array([r["label"] for r in block])
    found = []
    for anchor in anchors:
        alike = labels == anchor["label"]
        usable = alike & (ids != anchor["id"]) if anchor["alike"] else ~alike
        windows = [(x["low"], x["high"]) for x in anchor["windows"]]
        places, scores = lists.best(np.array(anchor["v"], np.int64), usable, windows, count)
        order = np.lexsort((ids[places], -scores))
        places, scores = places[order], scores[order]
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))[:count]
            found += [(anchor["id"], high, block[places[i]]["id"], int(scores[i])) for i in inside]
    return found


def _best_rows(items: DataFrame, anchors: DataFrame, alike: bool, count: int, blocks: int, slices: int) -> DataFrame:
    """``anchor_id``, ``high`` (the window's upper end), ``id``, ``score`` and
    ``rank`` of the best rows in each window of ``anchors``, over all blocks."""
    window = "array<struct<low: long, high: long>>"
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda name, n: F.pmod(F.xxhash64(F.col("id"), F.lit(name)), F.lit(n)).cast("int")
    rows = items.select("*", F.lit(None).cast(window).alias("windows"), F.lit(alike).alias("alike"))
    rows = rows.withColumn("block", deal("block", blocks)).withColumn("slice", every(slices))
    asking = anchors.select("id", "label", "v", "windows", F.lit(alike).alias("alike"))
    asking = asking.withColumn("block", every(blocks)).withColumn("slice", deal("slice", slices))
    both = rows.unionByName(asking).withColumn("width", F.size("v"))
    kind = items.schema["id"].dataType.simpleString()
    found = map_groups(
        both, ["width", "block", "slice"], f"anchor_id {kind}, high long, id {kind}, score long", lambda rows: _search(rows, count)
    )
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score`` for the rows that ``is_anchor`` holds for.

    An anchor's positives are the ``positives`` best other rows of its label.  The
    negatives of each are the ``negatives`` best rows of other labels that score
    from ``least_percent`` of the positive's score up to all of it.  Ties go to the
    lesser key.  Components become whole numbers by ``scale`` and rounding down.

    Rows take no part if their key, label or vector is null, or if a component is
    null, not finite, or beyond 2**26 once scaled.  Vectors of different length
    don't meet.  Of rows that share a key, only the first by label and vector
    counts.  An anchor without positives, and a positive with a negative score,
    has no negatives.  Other columns are ignored.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    usable = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & fits)
    marked = usable.select(F.col(key).alias("id"), F.struct(F.col(label).alias("label"), scaled.alias("v"), is_anchor.alias("anchor")).alias("x"))
    items = written(marked.groupBy("id").agg(F.min("x").alias("x")).select("id", "x.*"), "vectors")
    count, asking = items.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    sizes = max(1, -(-count // BLOCK)), max(1, -(-asking // SLICE))
    anchors, items = items.filter("anchor").drop("anchor"), items.drop("anchor")
    whole = F.array(F.struct(F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    near = _best_rows(items, anchors.withColumn("windows", whole), True, positives, *sizes)
    near = written(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low = F.ceil(F.col("positive_score") * F.lit(least_percent).cast("decimal(3,0)") / 100).cast("long")
    windows = near.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set(F.struct(low.alias("low"), F.col("positive_score").alias("high"))).alias("windows")
    )
    hard = _best_rows(items, anchors.join(windows, "id"), False, negatives, *sizes)
    hard = hard.select("anchor_id", F.col("high").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
