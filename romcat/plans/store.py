"""A catalogue store on plain Parquet with atomic, file-level commits.

Layout under the store root::

    loads/load_id=<L>/kind=row/      catalogue rows (with their source path)
    loads/load_id=<L>/kind=file/     ledger entries of loaded documents
    loads/load_id=<L>/kind=reject/   documents set aside, with the reason
    loads/load_id=<L>/kind=gone/     ledger tombstones of removed documents
    metadata/load_id=<L>/            key/value settings written by load L
    commits/load_id=<L>/             one row: the action and commit time

Nothing is rewritten or deleted.  A load becomes visible only when its commit
row is written, after all of its data; a job that dies earlier leaves files no
reader looks at.  A document's rows are visible while its ledger entry is the
newest one for its path, so reloading a changed document replaces its rows in
one commit, and a tombstone hides a removed one.  Wiping writes a commit of
kind 'wipe': everything committed before it is hidden (the key/value settings
excepted).  A 'rebuild' does the same and holds the new rows, in one commit.  Load ids sort in commit order.
"""

from __future__ import annotations

import datetime
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from romcat.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, METADATA_SCHEMA
from romcat.sources.records import RECORD_SCHEMA

COMMIT_SCHEMA = T.StructType(
    [T.StructField("action", T.StringType()), T.StructField("committed_at", T.TimestampType())]
)
# Rows per Parquet file written by a load (a staged chunk).
MAX_ROWS_PER_FILE = 500_000
# Rows of one document that meet its ledger entry together, about.
ROWS_PER_PART = 100_000
STORE_RECORD_SCHEMA = T.StructType(
    [f for f in RECORD_SCHEMA.fields if f.name != "kind"]
    + [T.StructField("processed_at", T.TimestampType())]
)


def new_load_id() -> str:
    """Sortable, unique load id (commit order = lexical order)."""
    return f"L{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def utc_now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class CatalogStore:
    """Readers and writers of one store root (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----- paths
    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ----- commits
    def commits(self) -> DataFrame:
        path = self._dir("commits")
        if not _exists(self.spark, path):
            schema = T.StructType([T.StructField("load_id", T.StringType())] + COMMIT_SCHEMA.fields)
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path).select(
            F.col("load_id").cast("string"), "action", "committed_at"
        )

    def commit(self, load_id: str, action: str) -> None:
        """Make load ``load_id`` visible.  Must run after its data is written."""
        row = self.spark.createDataFrame([(action, utc_now())], COMMIT_SCHEMA)
        row.coalesce(1).write.parquet(f"{self._dir('commits')}/load_id={load_id}")

    def live_loads(self, include_wiped: bool = False) -> DataFrame:
        """Committed load ids not hidden by a later wipe (one small column)."""
        commits = self.commits()
        if include_wiped:
            return commits.select("load_id")
        # A wipe hides itself and all before it, a rebuild only what came before.
        last = commits.filter(F.col("action").isin("wipe", "rebuild")).orderBy(F.desc("load_id")).first()
        if last is None:
            return commits.select("load_id")
        shown = F.col("load_id") >= last.load_id if last.action == "rebuild" else F.col("load_id") > last.load_id
        return commits.filter(shown).select("load_id")

    # ----- records
    def _records(self, kind: str) -> DataFrame:
        path = self._dir("loads")
        schema = T.StructType(
            STORE_RECORD_SCHEMA.fields
            + [T.StructField("load_id", T.StringType()), T.StructField("kind", T.StringType())]
        )
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(STORE_RECORD_SCHEMA).parquet(path)
        df = df.select(*STORE_RECORD_SCHEMA.fieldNames(), F.col("load_id").cast("string"), F.col("kind").cast("string"))
        # Broadcast (one short row for each load), or all rows of a load would go to one task.
        return df.filter(F.col("kind") == kind).join(F.broadcast(self.live_loads()), "load_id", "left_semi")

    def write_records(self, records: DataFrame, load_id: str, processed_at: datetime.datetime) -> None:
        """Write a record stream (rows, file outcomes, rejects, tombstones) as load
        ``load_id``, beside what it has written before."""
        out = records.select(
            *[F.col(c) for c in STORE_RECORD_SCHEMA.fieldNames() if c != "processed_at"],
            F.lit(processed_at).cast("timestamp").alias("processed_at"),
            "kind",
        )
        (
            out.write.mode("append").option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .partitionBy("kind")
            .parquet(f"{self._dir('loads')}/load_id={load_id}")
        )

    def written(self, load_id: str) -> DataFrame:
        """All that load ``load_id`` has written so far, committed or not."""
        schema = T.StructType([*STORE_RECORD_SCHEMA.fields, T.StructField("kind", T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self._dir('loads')}/load_id={load_id}")

    def ledger_entries(self) -> DataFrame:
        """Newest ledger entry per path (loaded documents only)."""
        return self._newest("file")

    def _newest(self, kind: str) -> DataFrame:
        """The newest outcome of each path, where it is of this kind: a document
        that was reloaded, rejected or removed has no older outcome any more."""
        entries = self._records("file").unionByName(self._records("gone")).unionByName(self._records("reject"))
        newest = Window.partitionBy("path").orderBy(F.col("load_id").desc())
        return (
            entries.withColumn("rn", F.row_number().over(newest))
            .filter((F.col("rn") == 1) & (F.col("kind") == kind))
            .drop("rn")
        )

    def ledger(self) -> DataFrame:
        """The ledger: one row per loaded document path."""
        return self.ledger_entries().select(
            "path", F.col("dat_filename").alias("filename"), "content_md5", "length",
            "modification_time", "rows", "processed_at", "load_id",
        )

    def catalogue_with_source(self) -> DataFrame:
        """Visible catalogue rows with their source path and load id.

        The rows of a document share its path, so those of a large one are dealt
        into parts, and its ledger entry goes to each of them."""
        rows, source = self._records("row"), ["path", "load_id"]
        parts = F.ceil(F.count(F.lit(1)) / ROWS_PER_PART).cast("int").alias("parts")
        # At most one for every ROWS_PER_PART rows, so they are few enough to broadcast.
        large = F.broadcast(rows.groupBy(*source).agg(parts).filter("parts > 1"))
        current = self.ledger_entries().select(*source).join(large, source, "left").select(
            *source, F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
        )
        part = F.pmod(F.xxhash64(*CATALOG_COLUMNS), F.coalesce("parts", F.lit(1)))
        dealt = rows.join(large, source, "left").withColumn("part", part.cast("int")).drop("parts")
        return dealt.join(current, [*source, "part"], "left_semi").select(*rows.columns)

    def catalogue(self) -> DataFrame:
        """The catalogue table: 14 columns, one row per ROM entry."""
        return self.catalogue_with_source().select(*CATALOG_COLUMNS)

    def rejected(self) -> DataFrame:
        """Documents whose latest version was set aside."""
        return self._newest("reject").select("path", "dat_filename", "fmt", "error_class", "load_id")

    # ----- key/value settings
    def write_settings(self, settings: dict[str, str | None], load_id: str) -> None:
        rows = self.spark.createDataFrame(list(settings.items()), METADATA_SCHEMA)
        rows.coalesce(1).write.parquet(f"{self._dir('metadata')}/load_id={load_id}")

    def settings(self) -> DataFrame:
        """Current key/value settings: the newest committed value per key."""
        path = self._dir("metadata")
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], METADATA_SCHEMA)
        df = self.spark.read.schema(METADATA_SCHEMA).parquet(path).select(
            "key", "value", F.col("load_id").cast("string")
        )
        df = df.join(self.live_loads(include_wiped=True), "load_id", "left_semi")
        newest = Window.partitionBy("key").orderBy(F.col("load_id").desc())
        return df.withColumn("rn", F.row_number().over(newest)).filter("rn = 1").select("key", "value")

    def setting(self, key: str) -> DataFrame:
        """One row: key and its value, null when the key is absent."""
        probe = self.spark.createDataFrame([(key,)], "key string")
        return probe.join(self.settings(), "key", "left").select("key", "value")

    # ----- whole-store actions
    def wipe(self) -> str:
        """Hide all catalogue rows, ledger entries and rejects; settings stay."""
        load_id = new_load_id()
        self.commit(load_id, "wipe")
        return load_id

    def table_sizes(self) -> DataFrame:
        """Row counts of the catalogue, ledger and rejected tables."""
        parts = [
            self.catalogue().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("catalogue").alias("table_name"), "rows"),
            self.ledger().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("ledger").alias("table_name"), "rows"),
            self.rejected().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("rejected").alias("table_name"), "rows"),
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def table_columns(self) -> DataFrame:
        """Columns of the catalogue, ledger and rejected tables in their order,
        with their types and each table's row count.  The column list comes
        from the tables' schemas; an empty or never-loaded store has them too."""
        described = [
            (name, position, field.name, field.dataType.simpleString())
            for name, df in (("catalogue", self.catalogue()), ("ledger", self.ledger()), ("rejected", self.rejected()))
            for position, field in enumerate(df.schema.fields, start=1)
        ]
        columns = self.spark.createDataFrame(
            described, "table_name string, position int, column_name string, data_type string"
        )
        # One count row per table: three rows whatever the data size.
        return columns.join(F.broadcast(self.table_sizes()), "table_name").select(
            "table_name", "position", "column_name", "data_type", "rows"
        )


def new_store(spark: SparkSession, purpose: str = "store") -> CatalogStore:
    """A store in a fresh folder under the shared checkpoint folder."""
    from romcat.session import scratch_folder

    return CatalogStore(spark, scratch_folder(spark, purpose))


__all__ = ["CatalogStore", "new_load_id", "new_store"]
