"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of each group (a document's source, say) are the leaves of a tree in
which every 16 neighbours, in the order of their keys, become one digest.  The
groups' own roots are the leaves of a last tree, whose root stands for the whole
dataset.  What is stored is a directed acyclic graph addressed by content: a
record for each digest, with the digests it was made from.

A proof is found by descent.  A request holds the place of a row, whose digits to
the base 16 say which child to take at each record.  The children not taken are
the siblings that a proof lists, from the root down; reversed, they lead from the
leaf to the root.  Requests below one record are one request until they part, so
the root answers one request, not as many as there are rows.

Keys are numbered by sorting ranges of them: no group is ever in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from romcat.llm.groups import written

FAN = 16
_SEGMENT = "struct<before: string, after: string>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order: ``-`` for null, else length in bytes, ``:``, text."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def numbered(table: DataFrame, *order: str) -> DataFrame:
    """The table with ``place``, its rows' number from 0 in the given order, nulls
    first.  Rows are sorted in ranges, each written as one file; only the ranges'
    sizes, a row for each of them, are ever added up in one task."""
    ranges = written(table.repartitionByRange(*order).sortWithinPartitions(*order), "ranges")
    rows = ranges.select("*", F.col("_metadata.file_name").alias("_range"), F.col("_metadata.row_index").alias("_row"))
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"), F.min(F.struct(*order)).alias("_first"))
    before = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "_range").select(*table.columns, (F.col("_start") + F.col("_row")).alias("place"))


def _depth(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` of them."""
    depth = 0
    while FAN**depth < size:
        depth += 1
    return depth


def _depths(size: Column, most: int) -> Column:
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_depth(most))), F.lit(0), lambda d, k: d + (F.pow(F.lit(FAN), k) < size).cast("int")
    )


def _grow(nodes: DataFrame, most: int, purpose: str) -> tuple[list[DataFrame], DataFrame]:
    """Records by level, and the root of each ``tree`` of ``nodes`` (tree, depth,
    place, digest), the largest of which has ``most`` leaves."""
    records, roots = [], nodes.filter("depth = 0").select("tree", "depth", "digest")
    for level in range(1, _depth(most) + 1):
        runs = nodes.filter(F.col("depth") >= level).groupBy("tree", "depth", F.expr(f"place div {FAN}").alias("place"))
        children = runs.agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run")).select(
            "tree", "depth", "place", F.col("run.digest").alias("children")
        )
        nodes = written(children.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), f"{purpose}-{level}")
        roots = roots.unionByName(nodes.filter(F.col("depth") == level).select("tree", "depth", "digest"))
        # Equal parts of the data have equal digests, and one record.
        records.append(nodes.groupBy("digest").agg(F.first("children").alias("children")))
    return records, written(roots, f"{purpose}-roots")


def _descend(requests: DataFrame, roots: DataFrame, records: list[DataFrame]) -> DataFrame:
    """``requests`` (tree, depth, place and others) with ``digest``, the leaf at
    their place, and ``path``: the siblings met on the way from ``roots`` (tree,
    depth, digest, path)."""
    asked = [requests]
    for level in range(1, len(records)):
        above = asked[-1].filter(F.col("depth") >= level).select("tree", "depth", F.expr(f"place div {FAN}").alias("place")).distinct()
        asked.append(written(above, "requests") if level == 1 else above)
    reached = None
    for level in range(len(records), 0, -1):
        begun = roots.filter(F.col("depth") == level).select("tree", F.lit(0).cast("long").alias("above"), "digest", "path")
        at = begun if reached is None else begun.unionByName(reached.withColumnRenamed("place", "above").drop("depth"))
        opened = at.join(records[level - 1], "digest").drop("digest")
        digit = (F.col("place") % FAN).cast("int")
        met = asked[level - 1].filter(F.col("depth") >= level).withColumn("above", F.expr(f"place div {FAN}")).join(opened, ["tree", "above"])
        aside = F.struct(
            F.array_join(F.slice("children", 1, digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, FAN), "").alias("after"),
        )
        reached = met.select(
            *asked[level - 1].columns, F.element_at("children", digit + 1).alias("digest"), F.concat("path", F.array(aside)).alias("path")
        )
    alone = requests.filter("depth = 0").join(roots.select("tree", "digest", "path"), "tree")
    return alone if reached is None else reached.unionByName(alone)


@dataclass
class Manifest:
    """``root`` (null without rows); ``leaves``: a row's columns as ``row`` and its
    place; ``subroots`` and the records of both kinds of trees, from the leaves up."""

    root: str | None
    leaves: DataFrame
    subroots: DataFrame
    records: list[DataFrame]
    top_records: list[DataFrame]

    def proofs(self, wanted: Column | str = "true") -> DataFrame:
        """The columns of each row that ``wanted`` holds for (a condition on ``row``),
        with ``subroot``, ``root`` and ``proof``: for each level from the leaf up,
        the siblings ``before`` and ``after`` it."""
        requests = self.leaves.filter(wanted)
        sources = requests.select(F.col("tree").alias("place")).distinct()
        depth = len(self.top_records)
        sources = sources.select(F.lit(0).alias("tree"), F.lit(depth).alias("depth"), F.col("place"))
        top = sources.sparkSession.range(1).select(
            F.lit(0).alias("tree"), F.lit(depth).alias("depth"), F.lit(self.root).alias("digest"), F.array().cast(f"array<{_SEGMENT}>").alias("path")
        )
        found = _descend(sources, top, self.top_records).select(F.col("place").alias("tree"), "digest", "path")
        # Every digest on the way was reached from the root, the subroots included.
        roots = written(found.join(self.subroots.select("tree", "depth"), "tree"), "subroot-paths")
        proven = _descend(requests, roots, self.records).join(roots.select("tree", F.col("digest").alias("subroot")), "tree")
        return proven.select("row.*", "subroot", F.lit(self.root).alias("root"), F.reverse("path").alias("proof"))


def write_manifest(rows: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf") -> Manifest:
    """The manifest of ``rows``, each with its digest in ``leaf``.

    Rows stand in the order of ``group``, ``key`` and ``leaf``, nulls first; null
    is a group and a key like others.  Repeated rows are leaves of their own.  All
    columns come back with the proofs.  An empty table has no root.
    """
    named = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("leaf"))
    placed = written(numbered(named, "group", "key", "leaf"), "leaves")
    groups = placed.groupBy("group").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size"))
    trees = written(numbered(groups, "group").withColumnRenamed("place", "tree"), "groups")
    count, most = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    sized = trees.select("group", "tree", "start", _depths(F.col("size"), most).alias("depth"))
    same = placed["group"].eqNullSafe(sized["group"])
    leaves = placed.join(sized, same).select("row", "tree", "depth", (F.col("place") - F.col("start")).alias("place"), F.col("leaf").alias("digest"))
    leaves = written(leaves, "placed-leaves")
    records, subroots = _grow(leaves, most, "records")
    tops = subroots.select(F.lit(0).alias("tree"), F.lit(_depth(count)).alias("depth"), F.col("tree").alias("place"), "digest")
    top_records, top = _grow(tops, count, "top-records")
    root = top.first()
    return Manifest(root and root.digest, leaves.drop("digest"), subroots, records, top_records)


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of the siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf has with these siblings; another one than the
    manifest's if the row was changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, x: F.sha2(F.concat(x["before"], digest, x["after"]), 256))
