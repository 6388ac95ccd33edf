"""Jobs over the flat catalogue: summaries, filters, pages, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from romcat.functions.quality import is_verified as verified_flag
from romcat.functions.size import human_size as human_size_text
from romcat.jobs.inputs import DEFAULT_PLATFORM, local_files, staged_catalogue
from romcat.operators import collection, components, duplicates, filters, paging, summaries
from romcat.plans.page_index import PageIndex
from romcat.schema import CATALOG_COLUMNS
from romcat.session import scratch_folder

# Default filters of the filter and count jobs.
DEFAULT_FILTERS = {"platform": "NOVA", "game_name": "(19_5)"}
# Default page of the filtered-page job.
PAGE_FILTERS = {"category": "games", "title": "an"}
# Default cursor of the keyset page job: (dat_filename, game_name, rom_name).
DEFAULT_CURSOR = ("Orin Microstation", "", "")


def platform_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.platform_summary(staged_catalogue(spark, tables_dir))


def year_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.year_histogram(staged_catalogue(spark, tables_dir))


def hash_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.hash_conflicts(staged_catalogue(spark, tables_dir))


def collection_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection.completeness(staged_catalogue(spark, tables_dir), local_files(spark, tables_dir))


def missing_roms(spark: SparkSession, tables_dir: str, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    return collection.missing_rows(staged_catalogue(spark, tables_dir), local_files(spark, tables_dir), platform)


def human_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    sizes = staged_catalogue(spark, tables_dir).select("size").distinct()
    return sizes.select("size", human_size_text("size").alias("size_text"))


def is_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_catalogue(spark, tables_dir).select(
        "dat_filename", "game_name", "rom_name", "status", verified_flag().alias("verified")
    )


def filter_ilike(spark: SparkSession, tables_dir: str, filters_=None) -> DataFrame:
    return filters.filter_rows(staged_catalogue(spark, tables_dir), DEFAULT_FILTERS if filters_ is None else filters_).select(*CATALOG_COLUMNS)


def count_filtered(spark: SparkSession, tables_dir: str, filters_=None) -> DataFrame:
    return filters.count_rows(staged_catalogue(spark, tables_dir), DEFAULT_FILTERS if filters_ is None else filters_)


def count_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.count_rows(staged_catalogue(spark, tables_dir), None)


def verified_by_platform(spark: SparkSession, tables_dir: str, platform_text: str = "Nova 64") -> DataFrame:
    return filters.verified_by_platform(staged_catalogue(spark, tables_dir), platform_text)


def page_sorted(spark: SparkSession, tables_dir: str, sort_column: str = "release_year", ascending: bool = False,
                limit: int = 100, offset: int = 1000, filters_=None) -> DataFrame:
    return paging.page(staged_catalogue(spark, tables_dir), limit, offset, filters_, sort_column, ascending)


def page_filtered(spark: SparkSession, tables_dir: str, filters_=None, limit: int = 50, offset: int = 0) -> DataFrame:
    return paging.page(staged_catalogue(spark, tables_dir), limit, offset, PAGE_FILTERS if filters_ is None else filters_)


def page_halfway(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The page that starts halfway down the catalogue by year, from a sorted copy:
    what a user who jumps deep into a long list gets without another sort."""
    rows = staged_catalogue(spark, tables_dir)
    index = PageIndex(spark, scratch_folder(spark, "pages"), "release_year", ascending=False).build(rows)
    return index.page(limit, rows.count() // 2)


def page_keyset(spark: SparkSession, tables_dir: str, cursor=DEFAULT_CURSOR, limit: int = 200) -> DataFrame:
    return paging.page_after(staged_catalogue(spark, tables_dir), cursor, limit)


def dup_crc(spark: SparkSession, tables_dir: str, ignore_missing: bool = False) -> DataFrame:
    return duplicates.repeated_values(staged_catalogue(spark, tables_dir), "crc", ignore_missing)


def dup_md5(spark: SparkSession, tables_dir: str, ignore_missing: bool = False) -> DataFrame:
    return duplicates.repeated_values(staged_catalogue(spark, tables_dir), "md5", ignore_missing)


def dup_sha1(spark: SparkSession, tables_dir: str, ignore_missing: bool = False) -> DataFrame:
    return duplicates.repeated_values(staged_catalogue(spark, tables_dir), "sha1", ignore_missing)


def shared_rom_game_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.game_groups(staged_catalogue(spark, tables_dir))


def approx_distinct_md5_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_distinct_md5(staged_catalogue(spark, tables_dir))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_size_quantiles(staged_catalogue(spark, tables_dir))



# Reference SQL (DuckDB, over views named after the input tables) stating what
# each job above returns; the test suite compares the jobs with them.
_CAT = (
    "SELECT filename AS dat_filename, platform, category, game_name, title, release_year, description, "
    "rom_name, size, crc, md5, sha1, status, system FROM rom_chunks"
)
_TRIM = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"
_ORDER = (
    "dat_filename ASC NULLS LAST, game_name ASC NULLS LAST, rom_name ASC NULLS LAST, platform ASC NULLS LAST, "
    "category ASC NULLS LAST, title ASC NULLS LAST, release_year ASC NULLS LAST, description ASC NULLS LAST, "
    "size ASC NULLS LAST, crc ASC NULLS LAST, md5 ASC NULLS LAST, sha1 ASC NULLS LAST, status ASC NULLS LAST, "
    "system ASC NULLS LAST"
)
_COLS = ("dat_filename, platform, category, game_name, title, release_year, description, rom_name, size, crc, "
         "md5, sha1, status, system")

PLATFORM_SUMMARY_SQL = """
SELECT platform, count(*)::BIGINT AS roms, count(DISTINCT filename)::BIGINT AS files,
       sum(size)::BIGINT AS total_size,
       count(*) FILTER (WHERE coalesce(contains(status, '[!]'), false)
                           OR coalesce(contains(rom_name, '[!]'), false))::BIGINT AS verified,
       min(release_year) AS min_year, max(release_year) AS max_year
FROM rom_chunks GROUP BY platform
"""

YEAR_HISTOGRAM_SQL = """
SELECT platform, release_year, count(*)::BIGINT AS roms, count(DISTINCT game_name)::BIGINT AS games
FROM rom_chunks GROUP BY platform, release_year
"""

HASH_CONFLICTS_SQL = f"""
WITH k AS (SELECT lower(trim(md5, {_TRIM})) AS md5, size,
                  CASE WHEN lower(sha1) <> '' THEN lower(sha1) END AS sha1n FROM rom_chunks)
SELECT md5, count(DISTINCT size)::BIGINT AS sizes, count(DISTINCT sha1n)::BIGINT AS sha1s, count(*)::BIGINT AS rows
FROM k WHERE md5 IS NOT NULL AND md5 <> '' GROUP BY md5
HAVING count(DISTINCT size) > 1 OR count(DISTINCT sha1n) > 1
"""

COLLECTION_COMPLETENESS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM rom_chunks),
     held AS (SELECT DISTINCT md5(content) AS h FROM local_files),
     f AS (SELECT filename, coalesce(lower(trim(md5, {_TRIM})) IN (SELECT h FROM held), false) AS have FROM d)
SELECT filename AS dat_filename, count(*)::BIGINT AS roms, count(*) FILTER (WHERE have)::BIGINT AS have,
       count(*) FILTER (WHERE NOT have)::BIGINT AS missing
FROM f GROUP BY filename
"""

MISSING_ROMS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM rom_chunks WHERE platform = 'Vexa Nova 64'),
     held AS (SELECT DISTINCT md5(content) AS h FROM local_files)
SELECT filename AS dat_filename, game_name, rom_name, size, md5 FROM d
WHERE NOT coalesce(lower(trim(md5, {_TRIM})) IN (SELECT h FROM held), false)
"""

HUMAN_SIZE_SQL = """
WITH s AS (SELECT DISTINCT size FROM rom_chunks), v AS (SELECT size, size::DOUBLE AS x FROM s)
SELECT size, CASE WHEN x < 1024 THEN printf('%.2f B', x)
                  WHEN x / 1024 < 1024 THEN printf('%.2f KB', x / 1024)
                  WHEN x / 1048576 < 1024 THEN printf('%.2f MB', x / 1048576)
                  WHEN x / 1073741824 < 1024 THEN printf('%.2f GB', x / 1073741824)
                  ELSE printf('%.2f TB', x / 1099511627776) END AS size_text
FROM v
"""

IS_VERIFIED_SQL = """
SELECT filename AS dat_filename, game_name, rom_name, status,
       coalesce(contains(status, '[!]'), false) OR coalesce(contains(rom_name, '[!]'), false) AS verified
FROM rom_chunks
"""

FILTER_ILIKE_SQL = f"""
WITH c AS ({_CAT})
SELECT * FROM c WHERE platform::VARCHAR ILIKE '%NOVA%' AND game_name::VARCHAR ILIKE '%(19_5)%'
"""

COUNT_FILTERED_SQL = """
SELECT count(*)::BIGINT AS n FROM rom_chunks WHERE platform ILIKE '%NOVA%' AND game_name ILIKE '%(19_5)%'
"""

COUNT_ALL_SQL = "SELECT count(*)::BIGINT AS n FROM rom_chunks"

VERIFIED_BY_PLATFORM_SQL = """
SELECT game_name, rom_name FROM rom_chunks WHERE contains(platform, 'Nova 64') AND contains(rom_name, '[!]')
"""

PAGE_SORTED_SQL = f"""
WITH c AS ({_CAT}),
     o AS (SELECT row_number() OVER (ORDER BY release_year DESC NULLS LAST, {_ORDER})::BIGINT AS pos, * FROM c)
SELECT pos, {_COLS} FROM o WHERE pos BETWEEN 1001 AND 1100
"""

PAGE_HALFWAY_SQL = f"""
WITH c AS ({_CAT}),
     o AS (SELECT row_number() OVER (ORDER BY release_year DESC NULLS LAST, {_ORDER})::BIGINT AS pos, * FROM c)
SELECT pos, {_COLS} FROM o
WHERE pos > (SELECT count(*) // 2 FROM c) AND pos <= (SELECT count(*) // 2 + 100 FROM c)
"""

PAGE_FILTERED_SQL = f"""
WITH c AS ({_CAT}),
     f AS (SELECT * FROM c WHERE category ILIKE '%games%' AND title ILIKE '%an%'),
     o AS (SELECT row_number() OVER (ORDER BY {_ORDER})::BIGINT AS pos, * FROM f)
SELECT pos, {_COLS} FROM o WHERE pos BETWEEN 1 AND 50
"""

PAGE_KEYSET_SQL = f"""
WITH c AS ({_CAT}),
     f AS (SELECT * FROM c WHERE (dat_filename IS NULL OR dat_filename > 'Orin Microstation')
              OR (dat_filename = 'Orin Microstation' AND ((game_name IS NULL OR game_name > '')
              OR (game_name = '' AND (rom_name IS NULL OR rom_name > ''))))),
     o AS (SELECT row_number() OVER (ORDER BY {_ORDER})::BIGINT AS pos, * FROM f)
SELECT pos, {_COLS} FROM o WHERE pos <= 200
"""

DUP_CRC_SQL = "SELECT crc, count(*)::BIGINT AS count FROM rom_chunks GROUP BY crc HAVING count(*) > 1"
DUP_MD5_SQL = "SELECT md5, count(*)::BIGINT AS count FROM rom_chunks GROUP BY md5 HAVING count(*) > 1"
DUP_SHA1_SQL = "SELECT sha1, count(*)::BIGINT AS count FROM rom_chunks GROUP BY sha1 HAVING count(*) > 1"
