"""Two snapshots of a collection compared: what moved, changed, came and went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from romcat.functions.hashes import content_md5, normalized_hash
from romcat.operators.catalog import TIE_BREAK, order_key
from romcat.session import checkpointed


def _fingerprints(files: DataFrame) -> DataFrame:
    """path, length and a SHA-256 that stands for the bytes of each file."""
    return files.select("path", "length", F.sha2("content", 256).alias("bytes"))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def numbered(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``place``: each row's position from 1 within its group, by ``order``.

    A group may hold any share of all rows (empty files, say).  Rows are dealt
    out by ranges of (group, order), numbered inside each range, and shifted by
    the sizes of the group's earlier ranges, so no task gets a whole large group.
    """
    ranges = checkpointed(rows.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift")
    )
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(order))
    return (
        ranges.withColumn("_inside", inside)
        .join(shifts, [group, "_range"])
        .withColumn("place", F.col("_inside") + F.col("_shift"))
        .drop("_range", "_inside", "_shift")
    )


def collection_changes(before: DataFrame, today: DataFrame) -> DataFrame:
    """How each file of two snapshots fared: change, old_path, new_path, length.

    A path in both is 'kept' or 'changed'.  Other paths of equal content are
    paired in path order, as 'renamed' within a folder and 'moved' between
    folders; what is left over was 'deleted' or 'added'.
    """
    old = _fingerprints(before).select(
        F.col("path").alias("old_path"), F.col("length").alias("old_length"), F.col("bytes").alias("old_bytes")
    )
    new = _fingerprints(today).select(F.col("path").alias("new_path"), "length", "bytes")
    by_path = checkpointed(old.join(new, F.col("old_path") == F.col("new_path"), "full"))
    stayed = by_path.filter("old_path = new_path").select(
        F.when(F.col("old_bytes") == F.col("bytes"), "kept").otherwise("changed").alias("change"),
        "old_path", "new_path", "length",
    )
    left = by_path.filter("new_path is null").select("old_path", "old_length", F.col("old_bytes").alias("bytes"))
    came = by_path.filter("old_path is null").select("new_path", "length", "bytes")
    pairs = numbered(left, "bytes", "old_path").join(numbered(came, "bytes", "new_path"), ["bytes", "place"], "full")
    change = (
        F.when(F.col("new_path").isNull(), "deleted")
        .when(F.col("old_path").isNull(), "added")
        .when(_folder(F.col("old_path")) == _folder(F.col("new_path")), "renamed")
        .otherwise("moved")
    )
    return stayed.unionByName(
        pairs.select(change.alias("change"), "old_path", "new_path", F.coalesce("length", "old_length").alias("length"))
    )


def lost_roms(catalog: DataFrame, before: DataFrame, today: DataFrame) -> DataFrame:
    """Catalogued contents that the collection held before and holds no more.

    One row per MD5: the first path that held it, whether such a path was
    'overwritten' or all were 'deleted', and the first catalogue row with it.
    """
    now = checkpointed(today.select("path", content_md5("content").alias("md5")))
    held = before.select("path", content_md5("content").alias("md5")).join(now.select("md5").distinct(), "md5", "left_anti")
    still_there = now.select("path", F.lit(True).alias("there"))
    lost = held.join(still_there, "path", "left").groupBy("md5").agg(
        F.min("path").alias("old_path"),
        F.when(F.max("there"), "overwritten").otherwise("deleted").alias("cause"),
    )
    lost = checkpointed(lost)
    known = (
        catalog.select(normalized_hash("md5").alias("md5"), order_key(TIE_BREAK).alias("row"))
        .join(lost.select("md5"), "md5", "left_semi")
        .groupBy("md5")
        .agg(F.min("row").alias("row"))
    )
    return lost.join(known, "md5").select("md5", "old_path", "cause", *[F.col(f"row.{c}").alias(c) for c in TIE_BREAK])
