"""Streaming catalogue ingest ("direct" mode) and running platform counts."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.plans.store import CatalogStore, _exists, utc_now
from romcat.session import scratch_folder
from romcat.sources.listing import candidates
from romcat.sources.polyglot import LINE_DIALECT, scan_records
from romcat.streaming.common import first_seen, run_until_drained, source_stream, stream_tag


def _committed_batch(store: CatalogStore, suffix: str) -> bool:
    commits = store.commits()
    return commits.filter(F.col("load_id").endswith(suffix)).limit(1).count() > 0


def batch_writer(store: CatalogStore, tag: str, dialect: str = LINE_DIALECT):
    """foreachBatch function: parse one micro-batch and commit it as one load."""

    def write(batch: DataFrame, batch_id: int) -> None:
        suffix = f"S{tag}B{batch_id:012d}"
        if _committed_batch(store, suffix):
            return
        load_id = f"L{time.time_ns():020d}{suffix}"
        known = store.ledger().select("path").unionByName(store.rejected().select("path"))
        records = scan_records(candidates(first_seen(batch, known)), dialect)
        store.write_records(records, load_id, utc_now())
        store.commit(load_id, "load")

    return write


def run_stream_ingest(store: CatalogStore, source: str, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None, dialect: str = LINE_DIALECT,
                      source_format: str = "listing") -> str:
    """Ingest every file not seen yet under ``source`` into the store.

    ``source_format`` is 'listing' (Parquet listing files) or 'documents' (a
    live folder of catalogue documents).  Returns the checkpoint folder; run
    again with it to pick up new files only.
    """
    spark = store.spark
    checkpoint = checkpoint or scratch_folder(spark, "ingest-stream-checkpoint")
    stream = source_stream(spark, source, source_format, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(batch_writer(store, stream_tag(checkpoint), dialect))
    run_until_drained(writer, checkpoint)
    return checkpoint


def run_platform_counts(store: CatalogStore, source: str, counts_root: str, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, source_format: str = "listing") -> DataFrame:
    """Stream documents into the store and keep running per-platform counts.

    Every micro-batch appends its own counts (rows and distinct documents per
    platform) next to its load; a document arrives in exactly one batch, so the
    running totals are sums over batches.  Returns the totals.
    """
    spark = store.spark
    checkpoint = checkpoint or scratch_folder(spark, "counts-stream-checkpoint")
    tag = stream_tag(checkpoint)
    ingest = batch_writer(store, tag)

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, batch_id)
        loads = store.commits().filter(F.col("load_id").endswith(f"S{tag}B{batch_id:012d}"))
        load_id = loads.select("load_id").first()[0]
        row_dir = f"{store.root}/loads/load_id={load_id}/kind=row"
        if not _exists(spark, row_dir):
            return
        counts = spark.read.parquet(row_dir).groupBy("platform").agg(
            F.count(F.lit(1)).alias("roms"), F.count_distinct("path").alias("files")
        )
        counts.write.mode("overwrite").parquet(f"{counts_root}/batch={batch_id:012d}-{tag}")

    stream = source_stream(spark, source, source_format, max_files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(write), checkpoint)
    return platform_totals(spark, counts_root)


def platform_totals(spark, counts_root: str) -> DataFrame:
    if not _exists(spark, counts_root):
        return spark.createDataFrame([], "platform string, roms bigint, files bigint")
    per_batch = spark.read.schema("platform string, roms bigint, files bigint").parquet(counts_root)
    return per_batch.groupBy("platform").agg(
        F.sum("roms").cast("bigint").alias("roms"), F.sum("files").cast("bigint").alias("files")
    )
