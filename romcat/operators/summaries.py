"""Per-platform and per-release summaries of the catalogue and its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.functions.hashes import normalized_hash
from romcat.functions.quality import is_verified
from romcat.functions.text import parent_folder, release_tag
from romcat.sources.listing import candidates

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++);
# a 5% error bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def platform_summary(catalog: DataFrame) -> DataFrame:
    """Rows, files, bytes, verified dumps and year range per platform."""
    return catalog.groupBy("platform").agg(
        F.count(F.lit(1)).alias("roms"),
        F.count_distinct("dat_filename").alias("files"),
        F.sum("size").cast("bigint").alias("total_size"),
        F.sum(is_verified().cast("bigint")).alias("verified"),
        F.min("release_year").alias("min_year"),
        F.max("release_year").alias("max_year"),
    )


def year_histogram(catalog: DataFrame) -> DataFrame:
    """Rows and distinct game names per (platform, release year); null years bucketed."""
    return catalog.groupBy("platform", "release_year").agg(
        F.count(F.lit(1)).alias("roms"), F.count_distinct("game_name").alias("games")
    )


def release_mix(listing: DataFrame) -> DataFrame:
    """Candidate files and bytes per (release tag, system folder)."""
    files = candidates(listing.select("path", "length"))
    return files.groupBy(
        release_tag("path").alias("release_tag"), parent_folder("path").alias("system")
    ).agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))


def approx_distinct_md5(catalog: DataFrame) -> DataFrame:
    """Estimated distinct normalised MD5 values per platform (HyperLogLog++)."""
    return catalog.groupBy("platform").agg(
        F.approx_count_distinct(normalized_hash("md5"), DISTINCT_RSD).cast("double").alias("distinct_md5")
    )


def approx_size_quantiles(catalog: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of ROM size per platform."""
    q = F.percentile_approx("size", [0.5, 0.95], QUANTILE_ACCURACY)
    return catalog.groupBy("platform").agg(q.alias("q")).select(
        "platform", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )
