"""Jobs over a collection: against reference SQL, and on small made-up folders."""

import pytest
from romcat.jobs.inputs import staged_catalogue
from romcat.operators import lookup, snapshots
from romcat.plans.export import read_xml_documents, write_xml_documents
from romcat.plans.publish import publish_catalogue
from romcat.schema import CATALOG_SCHEMA


def test_copies_are_paired_in_path_order(spark):
    kind = "path string, length long, content binary"
    before = spark.createDataFrame([(f"/a/{i:03}", 0, b"") for i in range(300)] + [("/a/same", 1, b"x")], kind)
    today = spark.createDataFrame([(f"/b/{i:03}", 0, b"") for i in range(200)] + [("/a/same", 1, b"y")], kind)
    got = {(r.change, r.old_path, r.new_path) for r in snapshots.collection_changes(before, today).collect()}
    moved = {("moved", f"/a/{i:03}", f"/b/{i:03}") for i in range(200)}
    deleted = {("deleted", f"/a/{i:03}", None) for i in range(200, 300)}
    assert got == moved | deleted | {("changed", "/a/same", "/a/same")}


def test_publishing_again_changes_nothing(spark, data_dir, tmp_path):
    stored = staged_catalogue(spark, f"{data_dir}/sf0.001")
    published, quarantine = publish_catalogue(stored, str(tmp_path / "first"))
    again, nothing = publish_catalogue(published, str(tmp_path / "second"))
    assert again.exceptAll(published).count() == published.exceptAll(again).count() == nothing.count() == 0
    assert quarantine.filter("reason is null").count() == 0


def test_unknown_hash_types_are_refused(spark):
    for wrong in ((), ("md5", "sha256")):
        with pytest.raises(ValueError):
            lookup.check_hash_types(wrong)


def test_odd_values_survive_in_written_documents(spark, tmp_path):
    odd = [None, "", " a ", "x\r\ny\t", "<&>\"'", "Ünï\U0001f3ae", "bad\x01\ufffe"]
    rows = [("Odd - File's [1].dat", "p", "c", g, "t", None, d, r, 5, None, "", "AB", "good", "s") for g in odd for d in odd for r in odd[:6]]
    write_xml_documents(spark.createDataFrame([*rows, ("Other.dat", *rows[0][1:])], CATALOG_SCHEMA), str(tmp_path / "out"))
    clean = lambda x: x and x.replace("\x01", "\ufffd").replace("\ufffe", "\ufffd")
    got = read_xml_documents(spark, str(tmp_path / "out")).collect()
    want = [(r[0], clean(r[3]), clean(r[6]), r[7], 5, None, "", "AB", "good") for r in rows]
    want.append(("Other.dat", *want[0][1:]))
    fields = ("dat_filename", "game_name", "description", "rom_name", "size", "crc", "md5", "sha1", "status")
    assert sorted(map(str, want)) == sorted(str(tuple(r[x] for x in fields)) for r in got)
