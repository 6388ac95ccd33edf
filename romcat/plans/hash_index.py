"""A lasting index of the catalogue by checksum, for lookups that leave it in place.

A plain lookup sends the whole catalogue through a shuffle each time.  The index
is built once: the best catalogue row for each checksum, dealt into buckets by
that checksum and sorted in them.  A lookup then moves only the user's files to
the buckets, and Bloom filters let it skip row groups when few files are sought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romcat.functions.hashes import normalized_hash
from romcat.operators.lookup import HASH_TYPES, LOOKUP_COLUMNS, best_rows_by


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class HashIndex:
    """The index ``table`` of one checksum (md5, crc or sha1), with its files under ``root``."""

    def __init__(self, spark: SparkSession, table: str, root: str, hash_type: str = "md5", buckets: int = 200):
        if hash_type not in HASH_TYPES:
            raise ValueError(f"hash type must be one of {HASH_TYPES}, not {hash_type!r}")
        self.spark, self.table, self.root = spark, table, root.rstrip("/")
        self.hash_type, self.buckets = hash_type, buckets

    def build(self, catalog: DataFrame) -> HashIndex:
        """Write the index.  Stored checksums are compared without regard to letter
        case or blanks around them; rows without one are left out."""
        best = best_rows_by(catalog, normalized_hash(self.hash_type)).select(
            "key", *[F.col(f"best.{c}").alias(c) for c in dict.fromkeys([*LOOKUP_COLUMNS, self.hash_type])]
        )
        (
            best.repartition(self.buckets, "key")
            .write.bucketBy(self.buckets, "key").sortBy("key")
            .option("parquet.bloom.filter.enabled#key", "true")
            .option("path", self.root)
            .saveAsTable(self.table)
        )
        return self

    def open(self) -> HashIndex:
        """Make an index that another session built known to this one."""
        columns = self.spark.read.parquet(self.root).schema
        fields = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in columns)
        location = self.root.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quoted(self.table)} ({fields}) USING parquet "
            f"CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        return self

    def lookup(self, files: DataFrame, *keep: str) -> DataFrame:
        """Per file with a match: path, the columns ``keep`` of ``files``, and the
        lookup columns of the first catalogue row with its checksum.  ``files`` has
        path and a column named after the checksum."""
        sought = files.select("path", *keep, F.col(self.hash_type).alias("key")).filter("key is not null")
        found = sought.join(self.spark.table(_quoted(self.table)), "key")
        return found.select("path", *keep, *LOOKUP_COLUMNS)
