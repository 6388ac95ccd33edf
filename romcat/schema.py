"""Declared schemas of the catalogue store and its inputs (never inferred)."""

from pyspark.sql import types as T

# The flat catalogue: one row per ROM entry of a game in a catalogue document.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("dat_filename", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("rom_name", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("crc", T.StringType()),
        T.StructField("md5", T.StringType()),
        T.StructField("sha1", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("system", T.StringType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

# Staged chunks name the first column "filename" instead of "dat_filename".
STAGING_FILENAME = "filename"

# A listing of files under an input root (the binaryFile source, snake-cased).
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Ledger of loaded files.  A file's catalogue rows are visible only while its
# ledger row is the current one for its path.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("content_md5", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("removed", T.BooleanType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("dat_filename", T.StringType()),
        T.StructField("fmt", T.StringType()),
        T.StructField("error_class", T.StringType()),
    ]
)

METADATA_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

# A ledger as older stores keep it: basenames only.
BASENAME_LEDGER_SCHEMA = T.StructType(
    [T.StructField("filename", T.StringType()), T.StructField("processed_at", T.TimestampType())]
)
