"""Catalogue documents whose every ROM another document lists too.

Documents with the same entries are compared once, through the one whose path
comes first.  A document can only be covered by one that has its rarest entry, so
only those are compared with it, entry by entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.functions.hashes import normalized_hash
from romcat.session import checkpointed


def redundant_documents(rows: DataFrame) -> DataFrame:
    """``path``, ``entries``, ``covered_by`` and ``covering_entries`` of each document
    that can go without losing an entry.

    ``rows`` are catalogue rows with their path.  An entry is a size with its
    checksums, whatever its names and the letter case.  The covering document is the
    one with the most entries, then the least path; it is never covered itself.  An
    entry without a checksum can't be recognised, so its document always stays.
    """
    hashes = [F.coalesce(normalized_hash(c), F.lit("")).alias(c) for c in ("crc", "md5", "sha1")]
    listed = rows.filter("path is not null").select("path", "size", *hashes).distinct()
    entries = checkpointed(
        listed.select("path", F.md5(F.to_json(F.struct("size", "crc", "md5", "sha1"))).alias("entry"), F.expr("crc || md5 || sha1 <> ''").alias("known"))
    )
    # Equal sets of entries have equal counts and sums, so none is held in one row.
    sums = [F.sum(F.xxhash64("entry", F.lit(i)).cast("decimal(38,0)")).alias(f"sum{i}") for i in range(2)]
    same = ["entries", "sum0", "sum1"]
    files = checkpointed(entries.groupBy("path").agg(F.count(F.lit(1)).alias("entries"), *sums, F.bool_and("known").alias("known")))
    firsts = checkpointed(files.groupBy(*same, "known").agg(F.min("path").alias("first")))

    held = checkpointed(entries.join(firsts.select(F.col("first").alias("path"), "entries", "known"), "path").select(
        "path", "entry", "entries", firsts["known"]
    ))
    holders = held.groupBy("entry").agg(F.count(F.lit(1)).alias("holders"))
    rarest = held.filter("known").join(holders, "entry").groupBy("path", "entries").agg(
        F.min_by("entry", F.struct("holders", "entry")).alias("entry")
    )
    larger = held.select("entry", F.col("path").alias("by"), F.col("entries").alias("by_entries"))
    pairs = rarest.join(larger, "entry").filter("by_entries > entries").select("path", "by", "by_entries")
    shared = pairs.join(held.select("path", "entry", "entries"), "path").join(larger.select("by", "entry"), ["by", "entry"])
    covers = (
        shared.groupBy("path", "entries", "by", "by_entries").agg(F.count(F.lit(1)).alias("shared")).filter("shared = entries")
        .groupBy(F.col("path").alias("first")).agg(F.min(F.struct((-F.col("by_entries")).alias("order"), "by")).alias("best"))
    )
    found = files.filter("known").join(firsts.drop("known"), same).join(covers, "first", "left")
    return found.filter("best is not null or path <> first").select(
        "path", "entries", F.coalesce("best.by", "first").alias("covered_by"),
        F.coalesce(-F.col("best.order"), "entries").alias("covering_entries"),
    )
