"""Streaming ingest and identification: arrival order, restarts, replays."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from romcat.jobs import documents
from romcat.plans.store import CatalogStore
from romcat.schema import CATALOG_COLUMNS, LISTING_SCHEMA
from romcat.streaming.ingest import run_platform_counts, run_stream_ingest


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _split_listing(spark, source_table, folder, parts):
    """Write the listing as several Parquet files, one per arrival."""
    rows = spark.read.schema(LISTING_SCHEMA).parquet(source_table)
    tagged = rows.withColumn("part", F.abs(F.xxhash64("path")) % parts)
    paths = []
    for p in range(parts):
        out = os.path.join(folder, f"arrival-{p}")
        tagged.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def _rows(df):
    return Counter(tuple(r) for r in df.select(*CATALOG_COLUMNS).collect())


def test_stream_ingest_equals_batch_across_restarts(spark, tmp_path, tables_dir):
    store = CatalogStore(spark, str(tmp_path / "store"))
    staged = _split_listing(spark, os.path.join(tables_dir, "dat_files.parquet"), str(tmp_path / "parts"), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    checkpoint = str(tmp_path / "ck")

    def arrive(i):
        src = staged[i]
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), landing / f"{i}-{name}")

    arrive(0)
    arrive(1)
    run_stream_ingest(store, str(landing), checkpoint, max_files_per_trigger=1)
    first = store.catalogue().count()
    arrive(2)
    arrive(3)
    run_stream_ingest(store, str(landing), checkpoint, max_files_per_trigger=1)
    expected = _rows(documents.polyglot_scan(spark, tables_dir))
    assert _rows(store.catalogue()) == expected
    assert first <= sum(expected.values())
    run_stream_ingest(store, str(landing), checkpoint)
    assert _rows(store.catalogue()) == expected


def test_running_platform_counts(spark, tmp_path, tables_dir):
    store = CatalogStore(spark, str(tmp_path / "store"))
    staged = _split_listing(spark, os.path.join(tables_dir, "dat_files.parquet"), str(tmp_path / "parts"), 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, src in enumerate(staged):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), landing / f"{i}-{name}")
    totals = run_platform_counts(store, str(landing), str(tmp_path / "counts"), str(tmp_path / "ck"), 1)
    rows = documents.polyglot_scan(spark, tables_dir)
    expected = {r.platform: (r.roms, r.files) for r in rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("roms"), F.count_distinct("path").alias("files")).collect()}
    assert {r.platform: (r.roms, r.files) for r in totals.collect()} == expected


def test_old_files_are_read_and_known_paths_are_not(spark, tmp_path):
    """Made-up documents: a late file a month old, then a path that comes again."""
    import os
    import time

    from romcat.plans.store import CatalogStore
    from romcat.plans.tables import import_parquet_folder, write_staged_chunks
    from romcat.sources.listing import from_binary_files
    from romcat.streaming.ingest import run_stream_ingest

    def put(folder, name, game, age_days=0):
        (tmp_path / "in" / folder).mkdir(parents=True, exist_ok=True)
        file = tmp_path / "in" / folder / name
        file.write_text(f"<?xml version='1.0'?><datafile><game name='{game}'><rom name='r'/></game></datafile>")
        os.utime(file, (time.time() - age_days * 86400,) * 2)

    store = CatalogStore(spark, str(tmp_path / "store"))
    put("x", "new.dat", "first")
    checkpoint = run_stream_ingest(store, str(tmp_path / "in"), str(tmp_path / "marks"), source_format="documents")
    put("x", "old.dat", "late", age_days=30)
    put("x", "new.dat", "second", age_days=-1)
    run_stream_ingest(store, str(tmp_path / "in"), checkpoint, source_format="documents")
    assert sorted(r.game_name for r in store.catalogue().collect()) == ["first", "late"]

    files = from_binary_files(spark.read.format("binaryFile").load(str(tmp_path / "in" / "x")))
    write_staged_chunks(files, str(tmp_path / "staged"))
    imported = import_parquet_folder(CatalogStore(spark, str(tmp_path / "other")), str(tmp_path / "staged"))
    assert sorted(r.game_name for r in imported.collect()) == ["late", "second"]
