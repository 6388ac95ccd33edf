"""Near-duplicate vectors through a pivot-permutation index.

A few well separated vectors serve as pivots, and every vector is described by
its nearest pivots in order (Chávez, Figueroa and Navarro, "Effective Proximity
Retrieval by Ordering Permutations", 2008).  Near vectors see the pivots in much
the same order.  The inverted lists are kept by pairs of pivots: vectors meet in
a list if they share at least two of their nearest ones.  A pair that meets in
several lists counts in the first of them only.  Lists are verified by exact
cosines, in blocks, so a list of any length is spread over many tasks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from romcat.llm.groups import Union, in_blocks, map_groups, written
from romcat.operators.connected import connected_components

NEAREST = 6


def choose_pivots(sample: np.ndarray, count: int, apart: float = 0.6) -> np.ndarray:
    """Up to ``count`` unit vectors of the sample with cosines below ``apart``."""
    free, chosen = np.ones(len(sample), bool), []
    while free.any() and len(chosen) < count:
        chosen.append(int(free.argmax()))
        free &= sample @ sample[chosen[-1]] < apart
        free[chosen[-1]] = False
    return sample[chosen]


def _list_links(rows: list[dict], bound: float) -> list[tuple]:
    """Links of one block: counts by vector, and enough pairs to connect them."""
    # The later places of a pivot pair's list never count a pair again.
    x = np.array([r["v"] for r in rows], float) / np.array([[r["norm"]] for r in rows])
    copies, chunk = np.array([r["copies"] for r in rows]), np.array([r["chunk"] for r in rows])
    near = x @ x.T >= bound
    np.fill_diagonal(near, False)
    if rows[0]["block"]["a"] != rows[0]["block"]["b"]:
        near &= chunk[:, None] != chunk[None, :]
    here, seen = (rows[0]["p"], rows[0]["q"]), [set(r["nearest"]) for r in rows]
    counts, met, found = np.zeros(len(rows), int), Union(len(rows)), []
    for i, j in zip(*np.nonzero(np.triu(near)), strict=True):
        if tuple(sorted(seen[i] & seen[j])[:2]) == here:
            counts[i] += copies[j]
            counts[j] += copies[i]
            if met.join(i, j):
                found.append((rows[i]["item"], rows[j]["item"], 0))
    return found + [(r["item"], r["item"], int(n)) for r, n in zip(rows, counts, strict=True) if n]


def near_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", bound: float = 0.9, sample: int = 4000
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors are linked if their cosine is ``bound`` or more.  The pivots come
    from a sample of ``sample`` vectors; every vector is indexed.  Vectors that
    are null, zero or hold null or non-finite components link with nothing, and
    neither do vectors of different length.  Repeated rows of a key count once
    and give repeated results; other columns are ignored.
    """
    values = F.col(vector)  # kept in their own type, which takes less room than doubles
    norm = F.sqrt(F.aggregate(values.cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x))
    usable = vectors.select(F.col(key).alias("id"), values.alias("v"), norm.alias("norm")).filter(
        "id is not null and norm > 0 and norm < double('infinity') and not isnan(norm)"
    )
    items = written(
        usable.groupBy("v").agg(F.min("id").alias("item"), F.countDistinct("id").alias("copies"), F.min("norm").alias("norm")),
        "vectors",
    )
    by_size: dict[int, list] = {}
    for row in items.orderBy(F.xxhash64("item")).limit(sample).collect():
        by_size.setdefault(len(row.v), []).append(np.array(row.v) / row.norm)
    # More pivots for more vectors keep the lists' length from growing as fast.
    count = int(np.clip(np.sqrt(items.count()), 32, 1024))
    pivots = vectors.sparkSession.sparkContext.broadcast({n: choose_pivots(np.array(x), count) for n, x in by_size.items()})

    def describe(batches):
        import pyarrow as pa

        for batch in batches:
            made = []
            for v, norm in zip(batch.column("v").to_pylist(), batch.column("norm").to_pylist(), strict=True):
                known = pivots.value.get(len(v), np.zeros((0, len(v))))
                order = np.argsort(-(known @ (np.array(v, float) / norm)), kind="stable")[:NEAREST]
                # Too few pivots to tell vectors apart: all of a length share one list.
                made.append(order.tolist() if len(known) >= 2 * NEAREST else [0, 1])
            yield batch.append_column("nearest", pa.array(made, pa.list_(pa.int32())))

    kind = items.schema["item"].dataType.simpleString()
    described = written(
        items.mapInArrow(describe, StructType([*items.schema.fields, StructField("nearest", ArrayType(IntegerType()))])), "described"
    )
    shared = [(F.element_at("nearest", a + 1), F.element_at("nearest", b + 1)) for a, b in combinations(range(NEAREST), 2)]
    pairs = F.when(
        F.size("nearest") == NEAREST,
        F.array(*(F.struct(F.least(a, b).alias("p"), F.greatest(a, b).alias("q")) for a, b in shared)),
    ).otherwise(F.array(F.struct(F.lit(0).alias("p"), F.lit(1).alias("q"))))
    # Lists are spread out from the described vectors on each use: written, they would hold every vector many times.
    lists = described.withColumn("n", F.size("v")).select("*", F.inline(pairs))
    length = lists.groupBy("n", "p", "q").agg(F.ceil(F.count(F.lit(1)) / 500).alias("chunks")).filter("chunks > 0")
    blocks = in_blocks(lists.join(length, ["n", "p", "q"]), "item", F.col("chunks"))
    links = written(
        map_groups(blocks, ["n", "p", "q", "block"], f"a {kind}, b {kind}, n long", lambda rows: _list_links(rows, bound)), "links"
    )
    linked = connected_components(links.filter("a <> b").select("a", "b")).select(F.col("node").alias("item"), "component")
    counts = links.groupBy(F.col("a").alias("item")).agg(F.sum("n").alias("others"))
    named = items.join(counts, "item", "left").join(linked, "item", "left")
    named = named.select(
        "v",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "item").alias("component_id"),
    )
    return (
        vectors.select(key, values.alias("v"))
        .join(named, "v", "left")
        .select(key, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", key).alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col(key)))
    )
