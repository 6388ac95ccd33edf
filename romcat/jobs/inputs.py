"""Readers of the input tables used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from romcat.operators.catalog import from_staged
from romcat.schema import BASENAME_LEDGER_SCHEMA, LISTING_SCHEMA, METADATA_SCHEMA
from romcat.sources.listing import read_table

# The input root of the catalogue documents, and the release it carries.
DEFAULT_ROOT = "/mnt/catalogue/TOSEC-v2023-05-14"
# Platform used by the platform-restricted jobs.
DEFAULT_PLATFORM = "Vexa Nova 64"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching exactly one table file (usable as a file-stream source)."""
    return f"{tables_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the catalogue input root (path, modification_time, length, content)."""
    return read_table(spark, tables_dir, "dat_files", LISTING_SCHEMA)


def local_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the user's collection."""
    return read_table(spark, tables_dir, "local_files", LISTING_SCHEMA)


def earlier_local_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the user's collection at an earlier time."""
    return read_table(spark, tables_dir, "local_files_before", LISTING_SCHEMA)


def staged_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged flat catalogue as catalogue rows (filename read as dat_filename)."""
    return from_staged(read_table(spark, tables_dir, "rom_chunks"))


def basename_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "processed_files", BASENAME_LEDGER_SCHEMA)


def settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "db_metadata", METADATA_SCHEMA)
