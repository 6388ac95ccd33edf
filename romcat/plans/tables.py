"""Table-level jobs: Parquet import/export, staged chunks, ledger and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from romcat.plans.store import CatalogStore, _exists, new_load_id, utc_now
from romcat.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, METADATA_SCHEMA, STAGING_FILENAME
from romcat.sources.polyglot import scan_records
from romcat.sources.records import catalog_rows, record

MAX_ROWS_PER_CHUNK = 500_000


def check_catalog_schema(df: DataFrame) -> DataFrame:
    """Catalogue columns of ``df`` matched by name (``filename`` accepted for
    dat_filename); a missing column or one of another type is refused."""
    if "dat_filename" not in df.columns and STAGING_FILENAME in df.columns:
        df = df.withColumnRenamed(STAGING_FILENAME, "dat_filename")
    types = {f.name: f.dataType for f in df.schema.fields}
    for field in CATALOG_SCHEMA.fields:
        if field.name not in types:
            raise ValueError(f"catalogue column {field.name!r} is missing")
        if types[field.name] != field.dataType:
            raise ValueError(
                f"catalogue column {field.name!r} has type {types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*CATALOG_COLUMNS)


def append_rows(store: CatalogStore, rows: DataFrame, source: str) -> str:
    """Append catalogue rows from a non-document source (a Parquet file or folder)
    as one committed load; the source id stands in for the document path."""
    load_id = new_load_id()
    src = F.lit(source)
    row_records = rows.select(
        record(kind=F.lit("row"), path=src, fmt=F.lit("parquet"), **{c: F.col(c) for c in CATALOG_COLUMNS}).alias("r")
    ).select("r.*")
    entry = store.spark.range(1).select(
        record(kind=F.lit("file"), path=src, fmt=F.lit("parquet"), dat_filename=src).alias("r")
    ).select("r.*")
    store.write_records(row_records.unionByName(entry), load_id, utc_now())
    store.commit(load_id, "import")
    return load_id


def load_rows(store: CatalogStore, load_id: str) -> DataFrame:
    """Catalogue rows written by one load."""
    row_dir = f"{store.root}/loads/load_id={load_id}/kind=row"
    if not _exists(store.spark, row_dir):
        return store.spark.createDataFrame([], CATALOG_SCHEMA)
    return store.spark.read.parquet(row_dir).select(*CATALOG_COLUMNS)


def import_parquet(store: CatalogStore, parquet_path: str) -> DataFrame:
    """Append one Parquet file of catalogue rows; one row: rows_imported."""
    rows = check_catalog_schema(store.spark.read.parquet(parquet_path))
    load_id = append_rows(store, rows, f"parquet:{parquet_path}")
    n = load_rows(store, load_id).count()
    return store.spark.createDataFrame([(n,)], "rows_imported bigint")


def import_parquet_folder(store: CatalogStore, folder: str) -> DataFrame:
    """Append every Parquet chunk of a folder and its sub-folders, columns
    united by name.

    A missing folder is an error; a folder without chunks adds nothing.
    Returns the rows added.
    """
    spark = store.spark
    if not _exists(spark, folder):
        raise FileNotFoundError(f"Parquet folder not found: {folder}")
    # Chunks may lie in sub-folders, as staging writes them.
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if reader.format("binaryFile").load(folder).select("path").limit(1).count() == 0:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    chunks = reader.option("mergeSchema", "true").format("parquet").load(folder)
    if "dat_filename" not in chunks.columns and STAGING_FILENAME in chunks.columns:
        chunks = chunks.withColumnRenamed(STAGING_FILENAME, "dat_filename")
    for field in CATALOG_SCHEMA.fields:
        if field.name not in chunks.columns:
            chunks = chunks.withColumn(field.name, F.lit(None).cast(field.dataType))
    rows = chunks.select(*[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMA.fields])
    load_id = append_rows(store, rows, f"parquet-folder:{folder}")
    return load_rows(store, load_id)


def export_parquet(catalogue: DataFrame, folder: str) -> None:
    """Write the catalogue as snappy Parquet with the catalogue column names and types."""
    out = catalogue.select(*[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMA.fields])
    out.write.option("compression", "snappy").parquet(folder)


def write_staged_chunks(files: DataFrame, folder: str) -> DataFrame:
    """Stage each parsed document as snappy Parquet chunks (at most 500,000 rows
    each, one sub-folder per document) and report rows and chunks per document.

    Chunks use the staging column name ``filename``.  A rejected document
    stages nothing.  Every document's rows come from one task (XML is parsed
    in place, CMP lines are clustered by path), so its chunks never mix with
    another document's and same-named documents never overwrite each other.
    """
    spark = files.sparkSession
    records = scan_records(files)
    rows = catalog_rows(records).select(
        F.sha2(F.col("path"), 256).alias("source_id"),
        F.col("dat_filename").alias(STAGING_FILENAME),
        *[c for c in CATALOG_COLUMNS if c != "dat_filename"],
    )
    (
        rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_CHUNK)
        .option("compression", "snappy")
        .partitionBy("source_id")
        .parquet(folder)
    )
    documents = files.select("path", F.sha2(F.col("path"), 256).alias("source_id"))
    if _exists(spark, folder):
        staged = spark.read.parquet(folder).select("source_id", F.input_file_name().alias("chunk"))
        per_doc = staged.groupBy("source_id").agg(
            F.count(F.lit(1)).alias("roms"), F.count_distinct("chunk").cast("int").alias("chunks")
        )
    else:
        per_doc = spark.createDataFrame([], "source_id string, roms bigint, chunks int")
    return documents.join(per_doc, "source_id", "left").select(
        "path",
        F.coalesce("roms", F.lit(0)).cast("bigint").alias("roms"),
        F.coalesce("chunks", F.lit(0)).cast("int").alias("chunks"),
    )


LEDGER_OUT = T.StructType(
    [T.StructField("filename", T.StringType()), T.StructField("processed_at", T.TimestampType()),
     T.StructField("is_new", T.BooleanType())]
)


def ledger_insert_ignore(ledger: DataFrame, loaded_names: DataFrame, folder: str) -> DataFrame:
    """Ledger after recording loaded names: existing rows untouched, each new
    name added once with the run's time.  Written to ``folder``; returns it."""
    spark = ledger.sparkSession
    run_at = utc_now()
    existing = ledger.select("filename", "processed_at", F.lit(False).alias("is_new"))
    fresh = (
        loaded_names.select("filename").filter(F.col("filename").isNotNull()).distinct()
        .join(ledger.select("filename"), "filename", "left_anti")
        .select("filename", F.lit(run_at).cast("timestamp").alias("processed_at"), F.lit(True).alias("is_new"))
    )
    existing.unionByName(fresh).write.parquet(folder)
    return spark.read.schema(LEDGER_OUT).parquet(folder)


def upsert_settings(settings: DataFrame, updates: dict[str, str | None], folder: str) -> DataFrame:
    """Key/value store after insert-or-replace of ``updates``; written to ``folder``."""
    spark = settings.sparkSession
    new = spark.createDataFrame(list(updates.items()), METADATA_SCHEMA)
    kept = settings.select("key", "value").join(new.select("key"), "key", "left_anti")
    kept.unionByName(new).write.parquet(folder)
    return spark.read.schema(METADATA_SCHEMA).parquet(folder)


def get_setting(settings: DataFrame, key: str) -> DataFrame:
    """One row: key and its stored value (null when absent); exact key match."""
    spark = settings.sparkSession
    probe = spark.createDataFrame([(key,)], "key string")
    return probe.join(settings.select("key", "value"), "key", "left").select("key", "value")

