"""Loads into the catalogue store: atomicity, ledger, rejects, resume, wipe, reload."""

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from romcat.jobs import documents, inputs, loads
from romcat.plans import tables
from romcat.plans.store import CatalogStore, new_load_id, utc_now
from romcat.schema import CATALOG_COLUMNS, CATALOG_SCHEMA
from romcat.sources.listing import candidates
from romcat.sources.polyglot import scan_records
from tests.conftest import dataset_dirs


def _store(tmp_path, name="store"):
    from pyspark.sql import SparkSession

    return CatalogStore(SparkSession.getActiveSession(), str(tmp_path / name))


def _rows(df):
    return Counter(tuple(r) for r in df.select(*CATALOG_COLUMNS).collect())


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_uncommitted_load_stays_invisible(spark, tmp_path, tables_dir):
    store = _store(tmp_path)
    files = candidates(inputs.documents(spark, tables_dir))
    store.write_records(scan_records(files), new_load_id(), utc_now())
    assert store.catalogue().count() == 0
    assert store.ledger().count() == 0


@pytest.mark.parametrize("folder", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_table_schema_lists_columns_and_counts(spark, folder):
    got = {}
    for r in loads.table_schema(spark, folder).collect():
        got.setdefault(r.table_name, []).append((r.position, r.column_name, r.data_type, r.rows))
    staged = inputs.staged_catalogue(spark, folder).count()
    ledger_names = inputs.basename_ledger(spark, folder).select("filename").distinct().count()
    assert sorted(got["catalogue"]) == [
        (i, f.name, f.dataType.simpleString(), staged) for i, f in enumerate(CATALOG_SCHEMA.fields, start=1)
    ]
    assert [c for _, c, _, _ in sorted(got["ledger"])][:2] == ["path", "filename"]
    # The staged import is recorded as one more loaded source.
    assert {n for *_, n in got["ledger"]} == {ledger_names + 1}
    assert [c for _, c, _, _ in sorted(got["rejected"])] == ["path", "dat_filename", "fmt", "error_class", "load_id"]
    assert {n for *_, n in got["rejected"]} == {0}


def test_progress_tells_of_every_document(spark, tables_dir):
    heard = []
    calls = loads.load_progress(spark, tables_dir, lambda done, total: heard.append((done, total))).collect()
    sizes = sorted(r.length for r in candidates(inputs.documents(spark, tables_dir).select("path", "length")).collect())
    assert [(r.bytes_done, r.bytes_total) for r in calls] == heard and [r.call for r in calls] == list(range(1, len(sizes) + 1))
    assert sorted(b - a for a, b in zip([0, *(x[0] for x in heard)], (x[0] for x in heard))) == sizes
    assert {total for _, total in heard} == {sum(sizes)}


def test_parquet_imports(spark, tmp_path, tables_dir):
    store = _store(tmp_path)
    path = os.path.join(tables_dir, "rom_chunks.parquet")
    assert tables.import_parquet(store, path).first().rows_imported == spark.read.parquet(path).count()
    assert _rows(store.catalogue()) == _rows(inputs.staged_catalogue(spark, tables_dir))
    bad = spark.read.parquet(path).drop("sha1")
    bad.write.parquet(str(tmp_path / "bad"))
    with pytest.raises(ValueError):
        tables.import_parquet(_store(tmp_path, "s2"), str(tmp_path / "bad"))
    with pytest.raises(FileNotFoundError):
        tables.import_parquet_folder(_store(tmp_path, "s3"), str(tmp_path / "missing"))
    os.makedirs(tmp_path / "empty")
    assert tables.import_parquet_folder(_store(tmp_path, "s4"), str(tmp_path / "empty")).count() == 0
    chunks = spark.read.parquet(path).withColumnRenamed("crc", "crc_old")
    chunks.write.option("maxRecordsPerFile", 100).parquet(str(tmp_path / "chunks"))
    added = tables.import_parquet_folder(_store(tmp_path, "s5"), str(tmp_path / "chunks"))
    assert added.count() == chunks.count()
    assert added.filter(F.col("crc").isNotNull()).count() == 0


def test_staged_chunks_per_document(spark, tmp_path, tables_dir):
    files = candidates(inputs.documents(spark, tables_dir))
    report = {r.path: (r.roms, r.chunks) for r in tables.write_staged_chunks(files, str(tmp_path / "st")).collect()}
    per_path = Counter(r.path for r in documents.polyglot_scan(spark, tables_dir).collect())
    for path, (roms, chunks) in report.items():
        assert roms == per_path.get(path, 0)
        assert chunks == (0 if roms == 0 else -(-roms // 500_000))


def test_legacy_rows_follow_the_laws(spark, tables_dir):
    legacy = loads.catalog_ingest_legacy(spark, tables_dir)
    line = _rows(documents.cmp_scan_line(spark, tables_dir))
    xml_all = _rows(documents.xml_scan(spark, tables_dir))
    block = _rows(documents.cmp_scan_block(spark, tables_dir))
    game_only = _rows(documents.xml_scan_game_only(spark, tables_dir))
    assert _rows(legacy) == block + game_only
    assert not (game_only - xml_all)
    # Every block-dialect row is also read by the line dialect.
    assert not (block - line)


def test_lasting_catalogue_follows_a_growing_folder(spark, tmp_path):
    """Documents made up for this test: one good, one broken and later mended, one late."""
    folder, store = tmp_path / "dats", str(tmp_path / "kept")
    whole = '<datafile><game name="Ant Run"><rom name="{}" size="1"/></game></datafile>'
    (folder / "_old").mkdir(parents=True)
    (folder / "_old" / "A - Games.dat").write_text(whole.format("a.bin"))
    (folder / "B - Games.dat").write_text("<datafile><game>")
    assert tuple(loads.update_catalogue(spark, store, str(folder)).first()) == (2, 1, 0, 1, 1, 1)
    (folder / "B - Games.dat").write_text(whole.format("b.bin"))
    (folder / "C - Games.dat").write_text(whole.format("c.bin"))
    assert tuple(loads.update_catalogue(spark, store, str(folder)).first()) == (3, 2, 1, 0, 2, 3)
    assert tuple(loads.update_catalogue(spark, store, str(folder)).first()) == (3, 0, 3, 0, 0, 3)
    assert {r.rom_name for r in CatalogStore(spark, store).catalogue().collect()} == {"a.bin", "b.bin", "c.bin"}


def test_rows_of_one_document_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("romcat.plans.store.ROWS_PER_PART", 100)
    store = _store(tmp_path)
    row = [F.col("id").cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields]
    tables.append_rows(store, spark.range(4000).select(*row), "large")
    tables.append_rows(store, spark.range(50).select(*row), "small")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        read = store.catalogue_with_source().groupBy("path", F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    large = [r["count"] for r in read if r.path == "large"]
    assert sum(large) == 4000 and max(large) < 1500
    assert sum(r["count"] for r in read if r.path == "small") == 50
