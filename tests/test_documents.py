"""Hand-written catalogue documents (made up for these tests) through the scans and a load."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from romcat.functions.size import parse_size, read_size
from romcat.sources.detect import detect_format
from romcat.sources.polyglot import BLOCK_DIALECT, scan_records
from romcat.sources.records import catalog_rows

T0 = datetime.datetime(2024, 1, 1)

# Invented documents covering the odd cases of both formats.
CMP_TWO_GAMES = b"""clrmamepro (
  name "Vexa Nova 64 - Puzzles"
  author "nobody"
)

game (
  description "Sliding tiles, second printing"
  name "Tile Harbour (1993)(Quill)"
  rom ( name "harbour-a.bin" size 4096 md5 00ff00ff crc 0badcafe sha1 1234abcd )
)
game (
  name "Lantern Maze"
  rom ( size 77 name "lantern.bin" crc 00000001 )
)
"""
XML_FULL = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE datafile PUBLIC "-//Invented//DTD Catalogue//EN" "catalogue.dtd">
<datafile>
  <header><name>invented</name></header>
  <game name="Tom &amp; Jerry (1991)"><description>TJ</description><rom name=" spaced.bin " size="1kb" crc="AB12CD34"/></game>
  <machine name="Arcade Board"><rom name="board.rom" size="0x10" status="baddump"/></machine>
  <game name="Empty Desc"><description/><rom name="e.bin" size="5"/></game>
  <game name="No Desc"><rom name="n.bin"/></game>
  <game><description>nameless</description><rom name="x.bin" size="7"/></game>
  <game name="Romless"><description>none</description></game>
</datafile>
""".encode()
XML_TRUNCATED = b'<?xml version="1.0"?><datafile><game name="a"><rom name="x" si'
XML_BAD_SIZE = b'<?xml version="1.0"?><datafile><game name="a"><rom name="x" size="1"/><rom name="y" size="abc"/></game></datafile>'
CMP_LINE = (
    b'clrmamepro (\n\tname "hdr"\n)\n'
    b'game (\n\tname "Paren Game"\n\trom ( name "paren (x).bin" size 3 )\n)\n'
    b'resource (\n\tname "Res"\n\trom ( NAME "r.bin" SIZE 9 CRC DEADBEEF )\n)\n'
    b'game (\n\trom ( name "anon\xff.bin" size 1 )\n)\n'
    b'game (\n\tname "Multi"\n\trom (\n\t\tname "m.bin"\n\t\tsize 4\n\t)\n)\n'
)
JUNK = b"This is a plain note about the collection, not a catalogue."


def _listing(spark, docs):
    rows = [(p, T0, len(c), bytearray(c)) for p, c in docs]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_two_game_document(spark):
    files = _listing(spark, [("/dats/Vexa/Vexa Nova 64 - Puzzles.dat", CMP_TWO_GAMES)])
    rows = {r.rom_name: r for r in catalog_rows(scan_records(files)).collect()}
    tiles, maze = rows["harbour-a.bin"], rows["lantern.bin"]
    assert (tiles.platform, tiles.category, tiles.system) == ("Vexa Nova 64", "Puzzles", "Vexa")
    assert (tiles.title, tiles.release_year, tiles.description) == ("Tile Harbour", 1993, "Sliding tiles, second printing")
    assert (tiles.size, tiles.crc, tiles.md5, tiles.sha1) == (4096, "0badcafe", "00ff00ff", "1234abcd")
    assert (maze.title, maze.release_year, maze.description, maze.size, maze.md5) == ("Lantern Maze", None, "", 77, "")
    fmt = {r.path: r.format for r in detect_format(files).collect()}
    assert fmt == {"/dats/Vexa/Vexa Nova 64 - Puzzles.dat": "cmp"}


def test_xml_edge_cases(spark):
    files = _listing(spark, [("/dats/S/Inv - X.dat", XML_FULL)])
    rows = {r.rom_name: r for r in catalog_rows(scan_records(files)).collect()}
    assert set(rows) == {" spaced.bin ", "board.rom", "e.bin", "n.bin", "x.bin"}
    assert rows[" spaced.bin "].game_name == "Tom & Jerry (1991)" and rows[" spaced.bin "].size == 1024
    assert rows["board.rom"].status == "baddump" and rows["board.rom"].size == 16
    assert rows["e.bin"].description is None and rows["n.bin"].description == ""
    assert rows["x.bin"].game_name is None and rows["x.bin"].title == "Unknown"
    assert rows[" spaced.bin "].status == "good" and rows["n.bin"].size == 0
    older = {r.rom_name for r in catalog_rows(scan_records(files, BLOCK_DIALECT)).collect()}
    assert older == set(rows) - {"board.rom"}


def test_machine_size_rejects_in_both_dialects(spark):
    doc = (b'<?xml version="1.0"?><datafile><game name="g"><rom name="ok.bin" size="1"/></game>'
           b'<machine name="m"><rom name="bad.bin" size="abc"/></machine></datafile>')
    files = _listing(spark, [("/dats/S/mixed.dat", doc)])
    for dialect in ("line", BLOCK_DIALECT):
        recs = scan_records(files, dialect).collect()
        assert [(r.kind, r.error_class) for r in recs] == [("reject", "BAD_SIZE")]


def test_line_dialect_quirks(spark):
    files = _listing(spark, [("/dats/S/P - C.dat", CMP_LINE)])
    rows = {r.rom_name: r for r in catalog_rows(scan_records(files)).collect()}
    # Kept: a ')' inside a rom name, a resource block, upper-case keywords,
    # an anonymous game, an invalid byte (as U+FFFD); lost: the multi-line rom.
    assert set(rows) == {"paren (x).bin", "r.bin", "anon�.bin"}
    assert rows["r.bin"].game_name == "Res" and rows["r.bin"].size == 9 and rows["r.bin"].crc == "DEADBEEF"
    assert rows["anon�.bin"].game_name == "Unknown"
    block = {r.rom_name for r in catalog_rows(scan_records(files, BLOCK_DIALECT)).collect()}
    # The block reader opens blocks only at 'game (' and ends a rom at its first ')'.
    assert block == {"anon�.bin", "m.bin"}
    counts = scan_records(files).filter(F.col("kind") == "file").select("rows").first()
    assert counts.rows == 3


def test_xml_at_any_depth_and_in_any_encoding(spark):
    """Made-up documents: nested games, two roots, text after the root, Latin-1."""
    game = '<game name="%s"><rom name="r" size="1"/>%s</game>'
    inner = game % ("inner", "")
    docs = [
        ("/d/nested.dat", f"<?xml version='1.0'?><datafile><folder>{game % ('outer', inner)}</folder></datafile>".encode()),
        ("/d/two.dat", f"<?xml version='1.0'?><datafile>{inner}</datafile><datafile/>".encode()),
        ("/d/after.dat", f"<?xml version='1.0'?><datafile>{inner}</datafile> more >".encode()),
        ("/d/latin.dat", f"<?xml version='1.0' encoding='ISO-8859-1'?><datafile>{game % ('Café', '')}</datafile>".encode("latin-1")),
    ]
    records = scan_records(_listing(spark, docs))
    assert Counter((r.dat_filename, r.game_name) for r in catalog_rows(records).collect()) == Counter(
        [("nested.dat", "outer"), ("nested.dat", "inner"), ("latin.dat", "Café")]
    )
    rejected = {r.path: r.error_class for r in records.filter("kind = 'reject'").collect()}
    assert rejected == {"/d/two.dat": "MALFORMED_XML", "/d/after.dat": "MALFORMED_XML"}


def test_a_task_gets_few_documents_however_many_there_are(spark):
    from romcat.sources.polyglot import document_partitions

    few, many = (spark.range(n).selectExpr("10000000L AS length") for n in (100, 1000))
    assert document_partitions(few) >= 100 and document_partitions(many) >= 1000


def test_rows_of_a_large_document_are_neither_sorted_nor_held_in_one_value(spark):
    """A made-up document of each format with more rows than a batch has."""
    n = 25_000
    roms = "".join(f'<game name="g{i}"><rom name="r{i}" size="1"/></game>' for i in range(n))
    lines = "".join(f'game (\n name "g{i}"\n rom ( name "r{i}" size 1 )\n)\n' for i in range(n))
    docs = [
        ("/d/a.dat", f"<?xml version='1.0'?><datafile>{roms}</datafile>".encode()),
        ("/d/b.dat", f"<?xml version='1.0'?><datafile>{roms}".encode()),
        ("/d/c.dat", f"clrmamepro (\n)\n{lines}".encode()),
    ]
    records = scan_records(_listing(spark, docs))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Window" not in plan and "Generate" not in plan
    assert {(r.path, r.kind): r["count"] for r in records.groupBy("path", "kind").count().collect()} == {
        ("/d/a.dat", "row"): n, ("/d/a.dat", "file"): 1, ("/d/b.dat", "reject"): 1, ("/d/c.dat", "row"): n, ("/d/c.dat", "file"): 1,
    }
    assert {r.path: r.rows for r in records.filter("kind <> 'row'").collect()} == {"/d/a.dat": n, "/d/b.dat": 0, "/d/c.dat": n}


def test_sizes_read_in_python_are_those_of_the_column_function(spark):
    texts = [None, "", " ", "0", "007", "12", " 1.5kb ", "1,024", "-5", "10 mb", "3G", "2 k x", "$FF", "0x10", "0x_1f", "$-1", "0xzz", "$", "abc", "٣",
             "9223372036854775807", "9223372036854775808", "0" * 30 + "7", "9" * 30, "9007199254740992k", "0x7fffffffffffffff", "0x8000000000000000", " 5\n"]
    column = spark.createDataFrame([(x,) for x in texts], "raw string").select("raw", parse_size("raw").alias("size")).collect()
    assert [(r.raw, r.size) for r in column] == [(x, read_size(x)) for x in texts]
