"""Jobs over the catalogue documents: discovery, sniffing, scans, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romcat.functions.size import parse_size
from romcat.functions.text import path_metadata_columns, release_tag as release_tag_of
from romcat.functions.text import release_year, title_of
from romcat.jobs.inputs import documents
from romcat.operators import duplicates, summaries
from romcat.operators.redundancy import redundant_documents
from romcat.plans.ingest import ingest_batch
from romcat.plans.store import new_store
from romcat.plans.tables import write_staged_chunks
from romcat.schema import CATALOG_COLUMNS
from romcat.session import scratch_folder
from romcat.sources import detect, listing, polyglot, records
from romcat.sources import xml_scan as xml_source


def _sniffed(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = listing.candidates(documents(spark, tables_dir))
    return files.select("path", "length", "modification_time", "content", detect.format_of("content").alias("fmt"))


def discover_dat_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.discover(documents(spark, tables_dir))


def detect_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.detect_format(listing.candidates(documents(spark, tables_dir)))


def path_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = listing.candidates(documents(spark, tables_dir).select("path"))
    meta = path_metadata_columns("path")
    return files.select("path", *[meta[c].alias(c) for c in ("dat_filename", "platform", "category", "system")])


def release_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = listing.candidates(documents(spark, tables_dir).select("path"))
    return files.select("path", release_tag_of("path").alias("release_tag"))


def release_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.release_mix(documents(spark, tables_dir))


def duplicate_dat_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_contents(documents(spark, tables_dir))


def basename_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.basename_collisions(documents(spark, tables_dir))


def _rows_of_format(spark: SparkSession, tables_dir: str, fmt: str, dialect: str = polyglot.LINE_DIALECT):
    files = listing.candidates(documents(spark, tables_dir))
    return records.catalog_rows(polyglot.records_of_format(files, fmt, dialect)).select(*CATALOG_COLUMNS)


def xml_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows_of_format(spark, tables_dir, "xml")


def xml_scan_game_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows_of_format(spark, tables_dir, "xml", polyglot.BLOCK_DIALECT)


def cmp_scan_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows_of_format(spark, tables_dir, "cmp")


def cmp_scan_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows_of_format(spark, tables_dir, "cmp", polyglot.BLOCK_DIALECT)


def polyglot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = listing.candidates(documents(spark, tables_dir))
    return polyglot.polyglot_rows(files)


def redundant_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue files that a curator can drop before a load, as others list all they do."""
    return redundant_documents(polyglot_scan(spark, tables_dir))


def reject_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every document; returns the store's table of those it set aside."""
    store = new_store(spark, "catalogue-rejects")
    ingest_batch(store, documents(spark, tables_dir))
    return store.rejected().select("path", "dat_filename", "fmt", "error_class")


def title_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = polyglot_scan(spark, tables_dir).select("game_name").distinct()
    return names.select("game_name", title_of("game_name").alias("title"), release_year("game_name").alias("release_year"))


def size_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = polyglot.spread(listing.candidates(documents(spark, tables_dir)))
    xml = files.filter(detect.format_of("content") == "xml")
    return xml_source.xml_size_texts(xml).select("raw", parse_size("raw").alias("size"))


def staged_chunk_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsable = _sniffed(spark, tables_dir).filter(F.col("fmt").isin("xml", "cmp")).drop("fmt")
    return write_staged_chunks(parsable, scratch_folder(spark, "staged-chunks"))


# Reference SQL (DuckDB) for the jobs above that plain SQL can state.
_BASE = "regexp_extract(path, '[^/]*$')"
_CANDIDATES = f"SELECT * FROM dat_files WHERE ends_with(lower({_BASE}), '.dat')"
_WS = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"

DISCOVER_DAT_FILES_SQL = f"""
SELECT path, {_BASE} AS dat_filename, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS system, length
FROM ({_CANDIDATES})
"""

PATH_METADATA_SQL = f"""
WITH s AS (SELECT path, {_BASE} AS dat_filename, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS system,
                  regexp_replace({_BASE}, '\\.[^.]*$', '') AS stem FROM ({_CANDIDATES})),
     c AS (SELECT *, CASE WHEN contains(stem, '(TOSEC') THEN trim(split_part(stem, '(TOSEC', 1), {_WS})
                          ELSE stem END AS cut FROM s)
SELECT path, dat_filename, trim(split_part(cut, ' - ', 1), {_WS}) AS platform,
       CASE WHEN contains(cut, ' - ') THEN trim(substr(cut, strpos(cut, ' - ') + 3), {_WS})
            ELSE 'Standard' END AS category, system
FROM c
"""

RELEASE_TAG_SQL = f"""
SELECT path, CASE WHEN t = '' THEN 'Unknown' ELSE t END AS release_tag
FROM (SELECT path, regexp_extract({_BASE}, '(?i)(TOSEC-v[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS t
      FROM ({_CANDIDATES}))
"""

RELEASE_MIX_SQL = f"""
SELECT CASE WHEN t = '' THEN 'Unknown' ELSE t END AS release_tag, system, count(*)::BIGINT AS files,
       sum(length)::BIGINT AS bytes
FROM (SELECT regexp_extract({_BASE}, '(?i)(TOSEC-v[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS t,
             regexp_extract(path, '([^/]*)/[^/]*$', 1) AS system, length FROM ({_CANDIDATES}))
GROUP BY 1, 2
"""

DUPLICATE_DAT_CONTENT_SQL = f"""
WITH h AS (SELECT path, md5(content) AS content_md5 FROM ({_CANDIDATES}))
SELECT path, content_md5, count(*) OVER (PARTITION BY content_md5)::BIGINT AS copies FROM h
QUALIFY count(*) OVER (PARTITION BY content_md5) > 1
"""

BASENAME_COLLISIONS_SQL = f"""
SELECT {_BASE} AS basename, count(*)::BIGINT AS paths, count(DISTINCT md5(content))::BIGINT AS contents
FROM ({_CANDIDATES}) GROUP BY 1 HAVING count(*) >= 2
"""
