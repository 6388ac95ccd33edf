"""Duplicate finding: repeated hashes, copied documents, shared file names.

Every grouping here aggregates map-side first (Spark's partial aggregation), so
a value held by a third of all rows is pre-counted in every task before the
shuffle and never lands as one huge group in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.functions.hashes import content_md5, normalized_hash
from romcat.functions.text import basename
from romcat.sources.listing import candidates


def repeated_values(catalog: DataFrame, column: str, ignore_missing: bool = False) -> DataFrame:
    """Values of ``column`` (as stored) on more than one row, with ``count``.

    Null is one group and '' another unless ``ignore_missing`` drops both.
    """
    rows = catalog.select(column)
    if ignore_missing:
        rows = rows.filter(F.col(column).isNotNull() & (F.col(column) != ""))
    counted = rows.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return counted.filter(F.col("count") > 1).orderBy(F.col("count").desc(), F.col(column).asc_nulls_last())


def hash_conflicts(catalog: DataFrame) -> DataFrame:
    """MD5 values whose rows disagree on size or on the (non-empty) SHA1."""
    sha1 = F.lower(F.col("sha1"))
    keyed = catalog.select(
        normalized_hash("md5").alias("md5"),
        "size",
        F.when(sha1 != "", sha1).alias("sha1n"),
    ).filter(F.col("md5").isNotNull())
    grouped = keyed.groupBy("md5").agg(
        F.count_distinct("size").alias("sizes"),
        F.count_distinct("sha1n").alias("sha1s"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.filter((F.col("sizes") > 1) | (F.col("sha1s") > 1))


def duplicate_contents(listing: DataFrame) -> DataFrame:
    """Candidate paths whose bytes equal another candidate's: path, content_md5, copies."""
    hashed = candidates(listing.select("path", "content")).select(
        "path", content_md5("content").alias("content_md5")
    )
    copies = hashed.groupBy("content_md5").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return hashed.join(copies, "content_md5").select("path", "content_md5", "copies")


def basename_collisions(listing: DataFrame) -> DataFrame:
    """Basenames held by two or more candidate paths, with distinct contents."""
    named = candidates(listing.select("path", "content")).select(
        basename("path").alias("basename"), content_md5("content").alias("content_md5")
    )
    grouped = named.groupBy("basename").agg(
        F.count(F.lit(1)).alias("paths"), F.count_distinct("content_md5").alias("contents")
    )
    return grouped.filter(F.col("paths") >= 2)
