"""Near-duplicate texts by MinHash with sequential Bayesian verification.

1. Every text becomes its set of word shingles and a signature of 128 hashes.
   Texts with equal sets are one item from here on.
2. Items that agree in one of 16 bands of 4 hashes are candidates.  Signatures of
   candidates are compared in batches.  After each, a pair goes if its similarity
   reaches the bound with less than the chosen chance.  The others join items into
   families, in which all near copies of a text meet.
3. Within a family, pairs that pass the same comparison are verified on their full
   sets until the items are connected.

Many items may share a band, and many texts a family; both are worked on in blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.llm.groups import Union, in_blocks, map_groups, written
from romcat.llm.texts import Memo, map_texts
from romcat.operators.connected import connected_components

HASHES, BATCH, BANDS = 128, 32, 16
_draw = np.random.default_rng(20240229)
_FACTORS = _draw.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _draw.integers(0, 2**32, HASHES, dtype=np.uint32)


def least_matches(bound: float, miss: float) -> dict[int, int]:
    """For 32, 64, 96 and 128 compared hashes, the fewest matches at which the
    similarity reaches ``bound`` with a chance of at least ``miss``, all
    similarities being equally likely beforehand."""
    grid = (np.arange(4000) + 0.5) / 4000
    found = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= bound].sum() >= miss * density.sum():
                found[n] = m
                break
    return found


class Shingler:
    """Hashes of the distinct word shingles of a text, in rising order."""

    def __init__(self, words: int):
        self.words = words
        self._hash = Memo(xxhash.xxh3_64_intdigest)

    def __call__(self, text: str) -> np.ndarray:
        # bytes.lower and bytes.split know A-Z and the six ASCII blanks only.
        words = text.encode().lower().split()
        x = np.fromiter(map(self._hash.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(x))
        total = np.zeros(max(len(x) - size + 1, 0) if size else 0, np.uint64)
        for i in range(size):
            total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + x[i : len(x) - size + 1 + i]
        total = (total ^ (total >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        return np.unique(total ^ (total >> np.uint64(29)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value under each hash function, cut to 16 bits."""
    short = (shingles >> np.uint64(16)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at : at + 512, None] * _FACTORS + _TERMS).min(axis=0), out=least)
    return least.astype(np.uint16)


def similar_signatures(left: np.ndarray, right: np.ndarray, bounds: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Which rows pass every batch, and how many hashes they share."""
    alive, shared = np.arange(len(left)), np.zeros(len(left), int)
    for n, least in bounds.items():
        part = slice(n - BATCH, n)
        shared = shared + (left[alive, part] == right[alive, part]).sum(axis=1)
        passed = shared >= least
        alive, shared = alive[passed], shared[passed]
    return alive, shared


def _alike(rows: list[dict], bounds: dict[int, int]) -> list[tuple]:
    """Pairs that connect the items of a block as all of its likely near copies would."""
    marks = np.array([r["signature"] for r in rows], np.int64).view(np.uint16)
    chunk, part, found = np.array([r["chunk"] for r in rows]), np.arange(len(rows)), []
    inner = rows[0]["block"]["a"] == rows[0]["block"]["b"]
    for i in range(len(rows) - 1):
        apart = part[i + 1 :] != part[i]
        others = i + 1 + np.flatnonzero(apart if inner else apart & (chunk[i + 1 :] != chunk[i]))
        passed, _ = similar_signatures(np.broadcast_to(marks[i], (len(others), HASHES)), marks[others], bounds)
        if len(passed):
            parts, first = np.unique(part[others[passed]], return_index=True)
            found += [(rows[i]["item"], rows[j]["item"]) for j in others[passed[first]]]
            part[np.isin(part, parts)] = part[i]
    return found


def _links(rows: list[dict], percent: int, bounds: dict[int, int]) -> list[tuple]:
    """Links that connect the rows of a block as all of its links would."""
    marks = np.array([r["signature"] for r in rows], np.int64).view(np.uint16)
    sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
    sizes, chunk = np.array([len(x) for x in sets]), np.array([r["chunk"] for r in rows])
    inner = rows[0]["block"]["a"] == rows[0]["block"]["b"]
    met, found = Union(len(rows)), []
    for i in range(len(rows) - 1):
        others = np.arange(i + 1, len(rows))
        near = np.minimum(sizes[i], sizes[others]) * 100 >= percent * np.maximum(sizes[i], sizes[others])
        others = others[near & (inner | (chunk[others] != chunk[i]))]
        passed, shared = similar_signatures(np.broadcast_to(marks[i], (len(others), HASHES)), marks[others], bounds)
        for j in others[passed[np.argsort(-shared, kind="stable")]]:
            if met.find(i) != met.find(j):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    met.join(i, j)
                    found.append((rows[i]["item"], rows[j]["item"]))
    return found


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, miss: float = 1e-5
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their shingle sets of ``words`` words have a Jaccard
    similarity of ``percent`` or more.  ``component_id`` is the least key that
    links lead to and ``kept`` marks the document that has it.  A text with fewer
    words is one shingle.  Null, empty and blank texts have none and stay alone.
    Repeated rows give repeated results; other columns are ignored.
    """

    def describe():
        shingler = Shingler(words)

        def work(content: str) -> tuple[int, bytes | None, list[int] | None]:
            shingles = shingler(content)
            if not len(shingles):
                return 0, None, None
            return len(shingles), hashlib.blake2b(shingles, digest_size=16).digest(), signature(shingles).view(np.int64).tolist()

        return work

    described = written(
        map_texts(docs, [key], text, "n_shingles long, same binary, signature array<long>", describe), "signatures"
    )
    items = written(
        described.filter(F.col("same").isNotNull() & F.col(key).isNotNull())
        .groupBy("same")
        .agg(F.min(key).alias("item"), F.min("signature").alias("signature")),
        "items",
    )
    bands = items.select("item", F.posexplode(F.slice("signature", 1, BANDS)).alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Few items share a band with others, so few signatures are sent to meet there.
    met = written(bands.join(shared.select("band", "value", F.ceil(F.col("n") / 4000).alias("chunks")), ["band", "value"]), "bands")
    meeting = in_blocks(met.join(items.select("item", "signature"), "item"), "item", F.col("chunks"))
    ids = items.schema["item"].dataType.simpleString()
    tight = least_matches(percent / 100, miss)
    alike = map_groups(meeting, ["band", "value", "block"], f"a {ids}, b {ids}", lambda rows: _alike(rows, tight))
    families = written(connected_components(alike), "families")

    def shingle():
        shingler = Shingler(words)
        return lambda content: (shingler(content).tobytes(),)

    sizes = families.join(described.select(F.col(key).alias("node"), "n_shingles"), "node").groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / 400), F.ceil(F.sum("n_shingles") / 400_000)).alias("chunks")
    )
    members = families.join(sizes, "component").select(F.col("node").alias(key), "component", "chunks")
    texts = docs.select(key, text).join(members.hint("shuffle_hash"), key)
    full = map_texts(texts, [key, "component", "chunks"], text, "shingles binary", shingle)
    blocks = in_blocks(full.withColumnRenamed(key, "item").join(items.select("item", "signature"), "item"), "item", F.col("chunks"))
    links = map_groups(blocks, ["component", "block"], f"a {ids}, b {ids}", lambda rows: _links(rows, percent, tight))
    linked = connected_components(links).select(F.col("node").alias("item"), "component")
    named = items.join(linked, "item", "left").select("same", F.coalesce("component", "item").alias("component_id"))
    return (
        described.select(key, "n_shingles", "same")
        .join(named, "same", "left")
        .select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col(key)))
    )
