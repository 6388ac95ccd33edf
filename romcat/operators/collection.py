"""How much of the catalogue a user's collection holds, and what changed.

Catalogue rows with a null or empty MD5 can never match.  They still take part
in the one outer join, under a salted key no hash can equal (a '~' prefix and a
hash of the row), so the many hash-less rows spread over all join tasks instead
of meeting in one under a null key, and the catalogue is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.functions.hashes import content_md5, normalized_hash
from romcat.operators.catalog import distinct_rows


def local_md5s(local_files: DataFrame) -> DataFrame:
    """Distinct lower-case MD5 values of local file contents (column md5n)."""
    return local_files.select(content_md5("content").alias("md5n")).distinct()


def _held_flags(catalog_distinct: DataFrame, held: DataFrame) -> DataFrame:
    cols = catalog_distinct.columns
    salted = F.concat(F.lit("~"), F.xxhash64(*cols).cast("string"))
    keyed = catalog_distinct.withColumn("md5n", F.coalesce(normalized_hash("md5"), salted))
    flagged = keyed.join(held.withColumn("have", F.lit(True)), "md5n", "left")
    return flagged.withColumn("have", F.coalesce("have", F.lit(False)))


def completeness(catalog: DataFrame, local_files: DataFrame) -> DataFrame:
    """Per catalogue file: distinct rows, rows held by MD5, rows missing."""
    flagged = _held_flags(distinct_rows(catalog), local_md5s(local_files))
    return flagged.groupBy("dat_filename").agg(
        F.count(F.lit(1)).alias("roms"),
        F.sum(F.col("have").cast("bigint")).alias("have"),
    ).select("dat_filename", "roms", "have", (F.col("roms") - F.col("have")).alias("missing"))


def missing_entries(catalog: DataFrame, local_files: DataFrame) -> DataFrame:
    """Distinct catalogue rows that no local file holds by MD5."""
    flagged = _held_flags(distinct_rows(catalog), local_md5s(local_files))
    return flagged.filter(~F.col("have")).select(*catalog.columns)


def missing_rows(catalog: DataFrame, local_files: DataFrame, platform: str) -> DataFrame:
    """Distinct catalogue rows of one platform that no local file holds by MD5."""
    rows = distinct_rows(catalog.filter(F.col("platform") == platform))
    flagged = _held_flags(rows, local_md5s(local_files))
    return flagged.filter(~F.col("have")).select("dat_filename", "game_name", "rom_name", "size", "md5")


def release_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per platform: MD5s added, removed and kept between two catalogues.

    Both sides are stacked with a side flag and aggregated per (platform,
    MD5), then per platform: no join, a null platform groups like any other,
    and both aggregations combine map-side before their shuffle.
    """

    def pairs(df, side_old: bool):
        return df.select(
            "platform", normalized_hash("md5").alias("md5n"),
            F.lit(side_old).alias("in_old"), F.lit(not side_old).alias("in_new"),
        ).filter(F.col("md5n").isNotNull())

    both = (
        pairs(old, True)
        .unionByName(pairs(new, False))
        .groupBy("platform", "md5n")
        .agg(F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"))
    )
    return both.groupBy("platform").agg(
        F.count(F.when(F.col("in_new") & ~F.col("in_old"), 1)).alias("added"),
        F.count(F.when(F.col("in_old") & ~F.col("in_new"), 1)).alias("removed"),
        F.count(F.when(F.col("in_old") & F.col("in_new"), 1)).alias("kept"),
    )


def release_game_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per platform and game: roms added, removed, changed and kept between two
    catalogues, a rom being a rom name within its game.

    A rom on both sides is changed when its set of MD5 values differs.  The two
    sides are stacked with a side flag and aggregated three times, per (game,
    rom, MD5), per rom and per game; there is no join, null names and hashes
    group together, and every aggregation combines map-side, so repeated rows
    fold before a shuffle and a game with very many roms stays spread over
    tasks by rom name until its final count.
    """

    def tuples(df, side_old: bool):
        return df.select(
            "platform", "game_name", "rom_name", normalized_hash("md5").alias("md5n"),
            F.lit(side_old).alias("in_old"), F.lit(not side_old).alias("in_new"),
        )

    per_hash = (
        tuples(old, True)
        .unionByName(tuples(new, False))
        .groupBy("platform", "game_name", "rom_name", "md5n")
        .agg(F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"))
    )
    per_rom = per_hash.groupBy("platform", "game_name", "rom_name").agg(
        F.max("in_old").alias("on_old"),
        F.max("in_new").alias("on_new"),
        F.max(F.col("in_old") != F.col("in_new")).alias("differs"),
    )
    on_both = F.col("on_old") & F.col("on_new")
    return per_rom.groupBy("platform", "game_name").agg(
        F.count(F.when(F.col("on_new") & ~F.col("on_old"), 1)).alias("added"),
        F.count(F.when(F.col("on_old") & ~F.col("on_new"), 1)).alias("removed"),
        F.count(F.when(on_both & F.col("differs"), 1)).alias("changed"),
        F.count(F.when(on_both & ~F.col("differs"), 1)).alias("kept"),
    )


def local_duplicates(local_files: DataFrame) -> DataFrame:
    """Local files whose bytes equal another local file's: path, md5, copies.

    Copies are counted with a map-side-combined aggregation and joined back,
    so a content held by very many files never forms one huge group.
    """
    hashed = local_files.select("path", content_md5("content").alias("md5"))
    copies = hashed.groupBy("md5").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return hashed.join(copies, "md5").select("path", "md5", "copies")


def platform_coverage(catalog: DataFrame, local_files: DataFrame) -> DataFrame:
    """Per platform: distinct normalised ROM MD5s, how many the collection
    holds, and the held share (null when the platform has no hashes)."""
    hashes = (
        catalog.select("platform", normalized_hash("md5").alias("md5n"))
        .filter(F.col("md5n").isNotNull())
        .distinct()
    )
    flagged = hashes.join(local_md5s(local_files).withColumn("held", F.lit(1)), "md5n", "left")
    per_platform = flagged.groupBy("platform").agg(
        F.count(F.lit(1)).alias("distinct_md5"), F.count("held").alias("held")
    )
    platforms = catalog.select("platform").distinct()
    return platforms.join(per_platform, "platform", "left").select(
        "platform",
        F.coalesce("distinct_md5", F.lit(0)).cast("bigint").alias("distinct_md5"),
        F.coalesce("held", F.lit(0)).cast("bigint").alias("held"),
        (F.col("held") / F.col("distinct_md5")).cast("double").alias("share"),
    )
