"""The parse record stream shared by every document scan.

A scan turns each document into records of one struct type:

* ``kind='row'``    one catalogue row (the 14 catalogue columns, plus path/fmt)
* ``kind='file'``   one per document that loaded, with its row count
* ``kind='reject'`` one per document set aside, with its error class

Emitting the file record from the same pass as the rows lets a load write rows,
ledger entries and rejects in one job, reading and parsing every document once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from romcat.functions.hashes import content_md5
from romcat.functions.text import path_metadata_columns
from romcat.schema import CATALOG_SCHEMA

RECORD_FIELDS = (
    [T.StructField("kind", T.StringType()), T.StructField("path", T.StringType()),
     T.StructField("fmt", T.StringType())]
    + list(CATALOG_SCHEMA.fields)
    + [
        T.StructField("error_class", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("content_md5", T.StringType()),
    ]
)
RECORD_SCHEMA = T.StructType(RECORD_FIELDS)
RECORD_COLUMNS = [f.name for f in RECORD_FIELDS]

UNKNOWN_FORMAT = "UNKNOWN_FORMAT"
MALFORMED_XML = "MALFORMED_XML"
BAD_SIZE = "BAD_SIZE"


class Refused(ValueError):
    """A document that gives no rows; its argument is the error class."""


def record(**values: Column) -> Column:
    """A record struct; fields not given are typed nulls."""
    parts = []
    for f in RECORD_FIELDS:
        v = values.get(f.name)
        parts.append((v if v is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return F.struct(*parts)


def catalog_rows(records: DataFrame) -> DataFrame:
    """Catalogue rows of a record stream, with their source path and format."""
    return records.filter(F.col("kind") == "row").select("path", "fmt", *CATALOG_SCHEMA.fieldNames())


def document_columns() -> list[Column]:
    """Listing columns plus the per-document metadata every record carries."""
    meta = path_metadata_columns("path")
    return [
        F.col("path"),
        F.col("length"),
        F.col("modification_time"),
        F.col("content"),
        content_md5("content").alias("content_md5"),
        *[c.alias(n) for n, c in meta.items()],
    ]
