"""Listings of files under an input root, and the catalogue candidates among them.

A listing has the columns of Spark's binaryFile source in snake case: path,
modification_time, length, content.  It can come from a folder on storage
(``read_folder``) or from a Parquet table holding such rows (``read_listing``).
Every function here selects only the columns it needs, so a listing that is
only counted or classified by name never reads ``content``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romcat.functions.text import basename, parent_folder
from romcat.schema import LISTING_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_listing(spark: SparkSession, parquet_path: str) -> DataFrame:
    """A listing kept as Parquet rows, read with the declared listing schema."""
    return spark.read.schema(LISTING_SCHEMA).parquet(parquet_path)


def hidden_entries(spark: SparkSession, root: str) -> list[str]:
    """Paths under ``root`` whose name starts with '_' or '.'.

    Spark's file listing skips such names (they usually mark temporary or
    metadata files), but catalogue folders use them for real content, e.g.
    ``_backup/<platform>``.  This walks the folder tree on the Spark driver,
    reading file-system metadata only, so they can be listed as roots of their
    own.
    """
    jvm = spark.sparkContext._jvm
    start = jvm.org.apache.hadoop.fs.Path(root)
    fs = start.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    bare = start.toUri().getScheme() is None
    found, pending = [], [start]
    while pending:
        folder = pending.pop()
        for status in fs.listStatus(folder):
            path = status.getPath()
            name = path.getName()
            if name.startswith(("_", ".")):
                # Same form as the root: a bare path stays bare.
                found.append(path.toUri().getPath() if bare else path.toString())
            if status.isDirectory():
                pending.append(path)
    return sorted(found)


def read_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively) as a listing, hidden names included."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return from_binary_files(reader.load([root] + hidden_entries(spark, root)))


def glob_of_roots(root: str, extra: list[str]) -> str:
    """One Hadoop glob matching ``root`` and the given paths below it."""

    def escape(text):
        return re.sub(r"([{}\[\]*?,\\])", r"\\\1", text)

    root = root.rstrip("/")
    if not extra:
        return escape(root)
    tails = [""] + [escape(p[len(root):]) for p in extra if p.startswith(root)]
    return escape(root) + "{" + ",".join(tails) + "}"


def from_binary_files(df: DataFrame) -> DataFrame:
    """Rename binaryFile columns to the listing names."""
    return df.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def is_catalog_file(path="path"):
    """A catalogue candidate: the last path segment ends in '.dat', any case."""
    return F.lower(basename(path)).endswith(".dat")


def candidates(listing: DataFrame) -> DataFrame:
    """Rows of the listing that are catalogue candidates (all columns kept)."""
    return listing.filter(is_catalog_file("path"))


def discover(listing: DataFrame) -> DataFrame:
    """Catalogue candidates: path, dat_filename, system folder and byte length."""
    return candidates(listing.select("path", "length")).select(
        "path",
        basename("path").alias("dat_filename"),
        parent_folder("path").alias("system"),
        "length",
    )
