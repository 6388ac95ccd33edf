"""Jobs that load, reload, import, export and wipe the catalogue store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romcat.jobs.inputs import (
    DEFAULT_ROOT,
    basename_ledger,
    documents,
    settings,
    staged_catalogue,
    table_glob,
    table_path,
)
from romcat.plans import ingest as ingest_plans
from romcat.plans import tables
from romcat.plans.progress import Progress
from romcat.plans.store import CatalogStore, new_load_id, new_store
from romcat.functions.text import basename
from romcat.schema import CATALOG_COLUMNS
from romcat.session import scratch_folder
from romcat.sources.listing import candidates
from romcat.sources.polyglot import BLOCK_DIALECT, polyglot_rows
from romcat.sources.records import record
from romcat.streaming.ingest import run_platform_counts, run_stream_ingest

# Settings written by the settings job unless others are given.
DEFAULT_UPDATES = {"tosec_version": "TOSEC-v2023-05-14", "last_full_load": "2025-06-30"}


def import_settings(store: CatalogStore, rows: DataFrame) -> None:
    """Copy key/value rows into the store's settings as one committed load."""
    load_id = new_load_id()
    rows.select("key", "value").coalesce(1).write.parquet(f"{store.root}/metadata/load_id={load_id}")
    store.commit(load_id, "settings")


def import_basename_ledger(store: CatalogStore, ledger: DataFrame) -> None:
    """Adopt a ledger of basenames (older stores) as ledger entries of the store."""
    load_id = new_load_id()
    entries = ledger.select(
        record(kind=F.lit("file"), path=F.col("filename"), dat_filename=F.col("filename")).alias("r"),
        F.col("processed_at"),
    ).select("r.*", "processed_at")
    out = entries.select(*[c for c in entries.columns if c != "processed_at"], "processed_at")
    (out.write.partitionBy("kind").parquet(f"{store.root}/loads/load_id={load_id}"))
    store.commit(load_id, "ledger")


def catalog_ingest_batch(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    store = new_store(spark, "catalogue")
    ingest_plans.ingest_batch(store, documents(spark, tables_dir), root)
    return store.catalogue()


def catalog_ingest_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "catalogue-legacy")
    ingest_plans.ingest_batch(store, documents(spark, tables_dir), None, BLOCK_DIALECT)
    return store.catalogue()


def catalog_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "catalogue-stream")
    run_stream_ingest(store, table_glob(tables_dir, "dat_files"))
    return store.catalogue()


def stream_catalog_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "catalogue-counted")
    return run_platform_counts(store, table_glob(tables_dir, "dat_files"), scratch_folder(spark, "platform-counts"))


def catalog_resume_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue the load whose ledger is given; returns the rows added by this run."""
    store = new_store(spark, "catalogue-resume")
    import_basename_ledger(store, basename_ledger(spark, tables_dir))
    load_id = ingest_plans.resume_ingest(store, documents(spark, tables_dir))
    if load_id is None:
        return spark.createDataFrame([], staged_catalogue(spark, tables_dir).schema)
    return tables.load_rows(store, load_id)


def update_catalogue(spark: SparkSession, store_path: str, folder: str) -> DataFrame:
    """Bring the catalogue kept at ``store_path`` up to date with a real folder of
    documents; the store is made on the first run.  Returns what the run did."""
    return ingest_plans.update_from_folder(CatalogStore(spark, store_path), folder)


def catalog_fresh_rebuild(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    store = new_store(spark, "catalogue-fresh")
    import_settings(store, settings(spark, tables_dir))
    ingest_plans.fresh_rebuild(store, documents(spark, tables_dir), root)
    return store.catalogue()


def changed_file_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a store with the given ledger up to date; returns what was done to each file."""
    store = new_store(spark, "catalogue-reload")
    import_basename_ledger(store, basename_ledger(spark, tables_dir))
    return ingest_plans.reload_changed(store, documents(spark, tables_dir), scratch_folder(spark, "reload-staging"))


def load_progress(spark: SparkSession, tables_dir: str, progress: Progress | None = None) -> DataFrame:
    """Load every document and return the calls that a progress display gets: the
    bytes done and in total, once for each document.  ``progress`` gets them too."""
    calls: list[tuple[int, int, int]] = []

    def note(done: int, total: int) -> None:
        calls.append((len(calls) + 1, done, total))
        if progress:
            progress(done, total)

    ingest_plans.ingest_batch(new_store(spark, "catalogue-progress"), documents(spark, tables_dir), DEFAULT_ROOT, progress=note)
    return spark.createDataFrame(calls, "call int, bytes_done long, bytes_total long")


def load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "catalogue-stats")
    load_id = ingest_plans.ingest_batch(store, documents(spark, tables_dir))
    return ingest_plans.run_statistics(store, load_id)


def ingest_entry(spark: SparkSession, tables_dir: str, mode: str = "staged") -> DataFrame:
    if mode not in ingest_plans.MODES:
        raise ValueError(f"mode must be one of {ingest_plans.MODES}, not {mode!r}")
    store = new_store(spark, f"catalogue-{mode}")
    return ingest_plans.ingest(store, documents(spark, tables_dir), mode, DEFAULT_ROOT,
                               stream_source=table_glob(tables_dir, "dat_files"))


def resume_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    pending = ingest_plans.pending_files(documents(spark, tables_dir).select("path"), basename_ledger(spark, tables_dir))
    return pending.select("path", basename("path").alias("dat_filename"))


def version_gate(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, resume: bool = True) -> DataFrame:
    return ingest_plans.version_gate(
        spark, settings(spark, tables_dir), basename_ledger(spark, tables_dir), documents(spark, tables_dir), root, resume
    )


def ledger_insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = polyglot_rows(candidates(documents(spark, tables_dir))).select(F.col("dat_filename").alias("filename"))
    return tables.ledger_insert_ignore(basename_ledger(spark, tables_dir), names, scratch_folder(spark, "ledger"))


def metadata_upsert(spark: SparkSession, tables_dir: str, updates: dict | None = None) -> DataFrame:
    return tables.upsert_settings(settings(spark, tables_dir), DEFAULT_UPDATES if updates is None else updates, scratch_folder(spark, "settings"))


def metadata_get(spark: SparkSession, tables_dir: str, key: str = "tosec_version") -> DataFrame:
    return tables.get_setting(settings(spark, tables_dir), key)


def parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = scratch_folder(spark, "export")
    tables.export_parquet(staged_catalogue(spark, tables_dir), folder)
    return spark.read.parquet(folder).select(*CATALOG_COLUMNS)


def parquet_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "catalogue-import")
    return tables.import_parquet(store, table_path(tables_dir, "rom_chunks"))


def import_chunk_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load a folder of staged chunks into a new store; returns the rows added."""
    store = new_store(spark, "catalogue-folder-import")
    return tables.import_parquet_folder(store, folder)


def wipe_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "catalogue-wipe")
    tables.append_rows(store, staged_catalogue(spark, tables_dir), f"parquet:{table_path(tables_dir, 'rom_chunks')}")
    import_basename_ledger(store, basename_ledger(spark, tables_dir))
    store.wipe()
    return store.table_sizes()


def table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's tables as a user browsing it sees them: each table's
    columns in order with their types, and its row count after loading the
    staged catalogue and the ledger of loaded files."""
    store = new_store(spark, "catalogue-schema")
    tables.append_rows(store, staged_catalogue(spark, tables_dir), f"parquet:{table_path(tables_dir, 'rom_chunks')}")
    import_basename_ledger(store, basename_ledger(spark, tables_dir))
    return store.table_columns()


def release_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform: MD5s added, removed and kept by the newly parsed documents
    against the staged older catalogue."""
    from romcat.operators.collection import release_diff as diff
    from romcat.sources.polyglot import scan_records
    from romcat.sources.records import catalog_rows

    new_rows = catalog_rows(scan_records(candidates(documents(spark, tables_dir))))
    return diff(staged_catalogue(spark, tables_dir), new_rows)


def release_game_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform and game: roms added, removed, changed and kept by the
    newly parsed documents against the staged older catalogue, so a curator
    sees which games a new release touches before loading it."""
    from romcat.operators.collection import release_game_diff as diff
    from romcat.sources.polyglot import scan_records
    from romcat.sources.records import catalog_rows

    new_rows = catalog_rows(scan_records(candidates(documents(spark, tables_dir))))
    return diff(staged_catalogue(spark, tables_dir), new_rows)


# Reference SQL (DuckDB) for the jobs above that plain SQL can state.
_BASE = "regexp_extract(path, '[^/]*$')"
_CANDIDATES = f"SELECT * FROM dat_files WHERE ends_with(lower({_BASE}), '.dat')"
_CAT_ROWS = (
    "SELECT filename AS dat_filename, platform, category, game_name, title, release_year, description, "
    "rom_name, size, crc, md5, sha1, status, system FROM rom_chunks"
)

RESUME_PENDING_SQL = f"""
SELECT path, {_BASE} AS dat_filename FROM ({_CANDIDATES})
WHERE {_BASE} NOT IN (SELECT filename FROM processed_files)
"""

METADATA_GET_SQL = """
SELECT 'tosec_version' AS key, (SELECT value FROM db_metadata WHERE key = 'tosec_version') AS value
"""

METADATA_UPSERT_SQL = """
SELECT key, value FROM db_metadata WHERE key NOT IN ('tosec_version', 'last_full_load')
UNION ALL SELECT 'tosec_version', 'TOSEC-v2023-05-14'
UNION ALL SELECT 'last_full_load', '2025-06-30'
"""

VERSION_GATE_SQL = f"""
WITH s AS (SELECT (SELECT value FROM db_metadata WHERE key = 'tosec_version') AS stored_version,
                  'TOSEC-v2023-05-14' AS input_version,
                  (SELECT count(*) FROM processed_files)::BIGINT AS ledger_files),
     d AS (SELECT *, CASE WHEN coalesce(stored_version, '') <> '' AND stored_version <> input_version THEN 'fresh'
                          WHEN ledger_files > 0 THEN 'resume' ELSE 'load_all' END AS decision FROM s)
SELECT stored_version, input_version, decision, ledger_files,
       CASE WHEN decision = 'resume'
            THEN (SELECT count(*) FROM ({_CANDIDATES}) WHERE {_BASE} NOT IN (SELECT filename FROM processed_files))
            ELSE (SELECT count(*) FROM ({_CANDIDATES})) END::BIGINT AS files_to_load
FROM d
"""

PARQUET_EXPORT_SQL = _CAT_ROWS
PARQUET_FOLDER_IMPORT_SQL = _CAT_ROWS
PARQUET_IMPORT_SQL = "SELECT count(*)::BIGINT AS rows_imported FROM rom_chunks"

WIPE_CATALOG_SQL = """
SELECT * FROM (VALUES ('catalogue', 0::BIGINT), ('ledger', 0::BIGINT), ('rejected', 0::BIGINT)) t(table_name, rows)
"""
