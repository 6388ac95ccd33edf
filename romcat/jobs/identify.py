"""Jobs identifying the user's local files against the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romcat.functions.hashes import content_crc32, content_md5
from romcat.functions.jaro import jaro_winkler_udf
from romcat.functions.quality import match_quality as quality_of
from romcat.functions.text import clean_filename as clean_name
from romcat.jobs.inputs import DEFAULT_PLATFORM, earlier_local_files, local_files, staged_catalogue, table_glob
from romcat.operators import lookup
from romcat.operators.collection import local_duplicates as duplicates_of
from romcat.operators.collection import platform_coverage as coverage_of
from romcat.plans.hash_index import HashIndex
from romcat.plans.identify import identify_files
from romcat.plans.identify import rename_plan as plan_of
from romcat.plans.identify import suspect_dumps as suspects_of
from romcat.session import checkpointed, scratch_folder, ship_package
from romcat.streaming.identify import run_stream_identify


def file_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.file_hashes(local_files(spark, tables_dir)).select("path", "length", "crc", "md5", "sha1")


def clean_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return local_files(spark, tables_dir).select("path", clean_name("path").alias("query"))


def _md5_partners(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Local files joined with the distinct ``columns`` values of the catalogue
    rows sharing their exact MD5.  The catalogue side is de-duplicated first
    (map-side), so repeated rows of a common hash never multiply the join."""
    files = local_files(spark, tables_dir).select(
        "path", "length", content_md5("content").alias("file_md5"), content_crc32("content").alias("file_crc")
    )
    cat = (
        staged_catalogue(spark, tables_dir)
        .filter(F.col("md5").isNotNull() & (F.col("md5") != ""))
        .select("md5", *columns)
        .distinct()
    )
    return files.join(cat, files["file_md5"] == cat["md5"])


def jaro_winkler(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    jw = jaro_winkler_udf()
    pairs = _md5_partners(spark, tables_dir, ["game_name"]).select("path", "game_name").distinct()
    return pairs.select("path", "game_name", jw("game_name", clean_name("path")).alias("score"))


def match_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _md5_partners(spark, tables_dir, ["size", "crc"]).select("path", "length", "file_crc", "size", "crc").distinct()
    return pairs.select("path", "size", "crc", quality_of("size", "length", "crc", "file_crc").alias("quality"))


def _hashes(spark: SparkSession, tables_dir: str, kinds=("md5", "crc")) -> DataFrame:
    """File checksums, written once to the checkpoint folder so the content of
    the collection is read a single time however many plan branches use them."""
    return checkpointed(lookup.file_hashes(local_files(spark, tables_dir), kinds))


def hash_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.hash_lookup(_hashes(spark, tables_dir, ("md5",)), staged_catalogue(spark, tables_dir), "md5")


def hash_lookup_crc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.hash_lookup(_hashes(spark, tables_dir, ("crc",)), staged_catalogue(spark, tables_dir), "crc")


def hash_lookup_sha1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.hash_lookup(_hashes(spark, tables_dir, ("sha1",)), staged_catalogue(spark, tables_dir), "sha1")


def hash_lookup_platform(spark: SparkSession, tables_dir: str, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    return lookup.hash_lookup(_hashes(spark, tables_dir, ("md5",)), staged_catalogue(spark, tables_dir), "md5", platform)


def hash_lookup_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.hash_lookup(_hashes(spark, tables_dir, ("md5",)), staged_catalogue(spark, tables_dir), "md5",
                              normalized=True)


def fuzzy_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = local_files(spark, tables_dir).select("path")
    return lookup.fuzzy_lookup(files, staged_catalogue(spark, tables_dir))


def fuzzy_lookup_platform(spark: SparkSession, tables_dir: str, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    files = local_files(spark, tables_dir).select("path")
    return lookup.fuzzy_lookup(files, staged_catalogue(spark, tables_dir), platform=platform)


def fuzzy_lookup_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = local_files(spark, tables_dir).select("path")
    return lookup.fuzzy_lookup_approx(files, staged_catalogue(spark, tables_dir))


def resolve_hybrid(spark: SparkSession, tables_dir: str) -> DataFrame:
    hashes = _hashes(spark, tables_dir)
    return lookup.resolve_hybrid(hashes, staged_catalogue(spark, tables_dir))


def unmatched_local_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    hashes = _hashes(spark, tables_dir)
    r = lookup.resolve(hashes, staged_catalogue(spark, tables_dir))
    return r.filter(F.col("match_type") == "none").select("path", "length", F.col("file_md5").alias("md5"))


def bulk_identify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identify_files(local_files(spark, tables_dir), staged_catalogue(spark, tables_dir))


def stream_identify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stream_identify(
        staged_catalogue(spark, tables_dir), table_glob(tables_dir, "local_files"), scratch_folder(spark, "identified")
    )


def snapshot_lookup(spark: SparkSession, tables_dir: str, buckets: int = 200) -> DataFrame:
    """The catalogue entry of every file in both snapshots of the collection, by
    MD5.  The catalogue is indexed once, and both snapshots are looked up in it."""
    root = scratch_folder(spark, "hash-index")
    index = HashIndex(spark, "md5_" + root.rsplit("-", 1)[-1], root, buckets=buckets).build(staged_catalogue(spark, tables_dir))
    before, now = (
        files(spark, tables_dir).select("path", F.lit(name).alias("snapshot"), content_md5("content").alias("md5"))
        for files, name in ((earlier_local_files, "earlier"), (local_files, "current"))
    )
    return index.lookup(before.unionByName(now), "snapshot")


# Reference SQL (DuckDB) for the jobs above that plain SQL can state.
_CAT = (
    "SELECT filename AS dat_filename, platform, category, game_name, title, release_year, description, "
    "rom_name, size, crc, md5, sha1, status, system FROM rom_chunks"
)
_ORDER = (
    "dat_filename ASC NULLS LAST, game_name ASC NULLS LAST, rom_name ASC NULLS LAST, platform ASC NULLS LAST, "
    "category ASC NULLS LAST, title ASC NULLS LAST, release_year ASC NULLS LAST, description ASC NULLS LAST, "
    "size ASC NULLS LAST, crc ASC NULLS LAST, md5 ASC NULLS LAST, sha1 ASC NULLS LAST, status ASC NULLS LAST, "
    "system ASC NULLS LAST"
)
_LOOKUP = "rom_name, title, platform, category, release_year, description, size, md5, status, system"
_QUERY = "replace(regexp_replace(regexp_extract(path, '[^/]*$'), '\\.[^.]*$', ''), '_', ' ')"
_TRIM = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"


def _hash_lookup_sql(file_hash: str, key: str, where: str = "", extra: str = "") -> str:
    return f"""
WITH c AS ({_CAT}),
     f AS (SELECT path, {file_hash} AS h FROM local_files),
     m AS (SELECT f.path, c.*, row_number() OVER (PARTITION BY f.path ORDER BY {_ORDER}) AS rn
           FROM f JOIN c ON {key} = f.h WHERE {key} IS NOT NULL AND {key} <> '' {where})
SELECT path, {_LOOKUP}{extra}, 1.0::DOUBLE AS score FROM m WHERE rn = 1
"""


HASH_LOOKUP_SQL = _hash_lookup_sql("md5(content)", "c.md5")
HASH_LOOKUP_SHA1_SQL = _hash_lookup_sql("sha1(content)", "c.sha1", extra=", sha1")
HASH_LOOKUP_PLATFORM_SQL = _hash_lookup_sql("md5(content)", "c.md5", where="AND c.platform = 'Vexa Nova 64'")
HASH_LOOKUP_NORMALIZED_SQL = _hash_lookup_sql("md5(content)", f"lower(trim(c.md5, {_TRIM}))")

SNAPSHOT_LOOKUP_SQL = f"""
WITH k AS (SELECT lower(trim(md5, {_TRIM})) AS h, *, row_number() OVER (
               PARTITION BY lower(trim(md5, {_TRIM})) ORDER BY {_ORDER}) AS rn FROM ({_CAT})),
     f AS (SELECT path, 'earlier' AS snapshot, md5(content) AS h FROM local_files_before
           UNION ALL SELECT path, 'current', md5(content) FROM local_files)
SELECT path, snapshot, {_LOOKUP} FROM f JOIN k ON f.h = k.h AND rn = 1
"""

CLEAN_FILENAME_SQL = f"SELECT path, {_QUERY} AS query FROM local_files"

JARO_WINKLER_SQL = f"""
WITH p AS (SELECT DISTINCT l.path, c.game_name, {_QUERY.replace('path', 'l.path')} AS query
           FROM local_files l JOIN rom_chunks c ON c.md5 = md5(l.content))
SELECT path, game_name, jaro_winkler_similarity(game_name, query) AS score FROM p
"""


def _fuzzy_sql(where: str = "") -> str:
    return f"""
WITH q AS (SELECT path, {_QUERY} AS query FROM local_files),
     c AS ({_CAT}),
     s AS (SELECT q.path, c.*, jaro_winkler_similarity(c.game_name, q.query) AS score
           FROM q JOIN c ON c.game_name IS NOT NULL {where}),
     r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY round(score, 12) DESC, {_ORDER}) AS rn
           FROM s WHERE score > 0.6)
SELECT path, {_LOOKUP}, score FROM r WHERE rn = 1
"""


FUZZY_LOOKUP_SQL = _fuzzy_sql()
FUZZY_LOOKUP_PLATFORM_SQL = _fuzzy_sql("AND c.platform = 'Vexa Nova 64'")

_HYBRID = f"""
WITH c AS ({_CAT}),
     f AS (SELECT path, length, md5(content) AS h, {_QUERY} AS query FROM local_files),
     hm AS (SELECT f.path, c.*, 1.0::DOUBLE AS score,
                   row_number() OVER (PARTITION BY f.path ORDER BY {_ORDER}) AS rn
            FROM f JOIN c ON c.md5 = f.h WHERE c.md5 <> ''),
     h1 AS (SELECT * EXCLUDE (rn) FROM hm WHERE rn = 1),
     rest AS (SELECT * FROM f WHERE path NOT IN (SELECT path FROM h1)),
     fz AS (SELECT rest.path, c.*, jaro_winkler_similarity(c.game_name, rest.query) AS score
            FROM rest JOIN c ON c.game_name IS NOT NULL),
     fr AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY round(score, 12) DESC, {_ORDER}) AS rn
            FROM fz WHERE score > 0.6),
     f1 AS (SELECT * EXCLUDE (rn) FROM fr WHERE rn = 1),
     hybrid AS (
        SELECT f.path, f.length, f.h,
               CASE WHEN h1.path IS NOT NULL THEN 'hash' WHEN f1.path IS NOT NULL THEN 'fuzzy' ELSE 'none' END AS match_type,
               coalesce(h1.dat_filename, f1.dat_filename) AS dat_filename,
               coalesce(h1.game_name, f1.game_name) AS game_name,
               CASE WHEN h1.path IS NOT NULL THEN h1.rom_name ELSE f1.rom_name END AS rom_name,
               CASE WHEN h1.path IS NOT NULL THEN h1.title ELSE f1.title END AS title,
               CASE WHEN h1.path IS NOT NULL THEN h1.platform ELSE f1.platform END AS platform,
               CASE WHEN h1.path IS NOT NULL THEN h1.size ELSE f1.size END AS size,
               CASE WHEN h1.path IS NOT NULL THEN h1.md5 ELSE f1.md5 END AS md5,
               coalesce(h1.score, f1.score) AS score
        FROM f LEFT JOIN h1 ON h1.path = f.path LEFT JOIN f1 ON f1.path = f.path)
"""

RESOLVE_HYBRID_SQL = _HYBRID + """
SELECT path, match_type, dat_filename, game_name, rom_name, title, platform, size, md5, score FROM hybrid
"""

UNMATCHED_LOCAL_FILES_SQL = _HYBRID + """
SELECT path, length, h AS md5 FROM hybrid WHERE match_type = 'none'
"""


def suspect_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suspects_of(bulk_identify_files(spark, tables_dir))


def platform_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_of(staged_catalogue(spark, tables_dir), local_files(spark, tables_dir))


def local_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates_of(local_files(spark, tables_dir))


def rename_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_of(_hashes(spark, tables_dir, ("md5",)), staged_catalogue(spark, tables_dir))


LOCAL_DUPLICATES_SQL = """
WITH h AS (SELECT path, md5(content) AS md5 FROM local_files)
SELECT path, md5, count(*) OVER (PARTITION BY md5)::BIGINT AS copies FROM h
QUALIFY count(*) OVER (PARTITION BY md5) > 1
"""

RENAME_PLAN_SQL = f"""
WITH c AS ({_CAT}),
     f AS (SELECT path, md5(content) AS h FROM local_files),
     m AS (SELECT f.path, c.*, row_number() OVER (PARTITION BY f.path ORDER BY {_ORDER}) AS rn
           FROM f JOIN c ON c.md5 = f.h WHERE c.md5 <> ''),
     p AS (SELECT path, regexp_extract(path, '[^/]*$') AS current_name,
                  trim(rom_name, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS target_name, platform
           FROM m WHERE rn = 1)
SELECT * FROM p WHERE target_name IS NOT NULL AND target_name <> current_name
"""

PLATFORM_COVERAGE_SQL = f"""
WITH h AS (SELECT DISTINCT platform, lower(trim(md5, {_TRIM})) AS m FROM rom_chunks
           WHERE md5 IS NOT NULL AND lower(trim(md5, {_TRIM})) <> ''),
     held AS (SELECT DISTINCT md5(content) AS m FROM local_files),
     p AS (SELECT platform, count(*)::BIGINT AS distinct_md5,
                  count(*) FILTER (WHERE m IN (SELECT m FROM held))::BIGINT AS held FROM h GROUP BY platform)
SELECT a.platform, coalesce(p.distinct_md5, 0)::BIGINT AS distinct_md5, coalesce(p.held, 0)::BIGINT AS held,
       (p.held / p.distinct_md5)::DOUBLE AS share
FROM (SELECT DISTINCT platform FROM rom_chunks) a LEFT JOIN p ON a.platform = p.platform
"""
