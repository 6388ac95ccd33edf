"""Files read in pieces: checksums, and documents loaded whole or not at all."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F
from romcat.plans.large_documents import document_rows
from romcat.sources import large_files
from romcat.sources.large_files import file_checksums, hash_large_files

DOCUMENT = """<?xml version="1.0"?><datafile><header><name>x</name></header>
<game name="A &amp; B (1990)"><description/><rom name=" a " size="0x10" md5="AB"/><rom name="b"/></game>
<machine name="C"><description>Über</description><rom name="c" size="2kb" status="verified"/></machine>%s</datafile>"""


def test_checksums_of_files_in_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "PIECE", 1000)
    contents = {"empty": b"", "small": b"abc", "long one": os.urandom(12_345)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = [(str(tmp_path / name), "clash") for name in contents] + [(f"file:{tmp_path}/small", "clash"), (None, "clash")]
    got = {r.path: r for r in hash_large_files(spark.createDataFrame(rows, "path string, md5 string")).collect()}
    for name, x in contents.items():
        r = got[str(tmp_path / name)]
        assert (r.length, r.crc, r.md5, r.sha1) == (len(x), f"{zlib.crc32(x):08x}", hashlib.md5(x).hexdigest(), hashlib.sha1(x).hexdigest())
    assert got[f"file:{tmp_path}/small"].crc == "352441c2" and got[None].length is None


def test_checksums_beyond_two_gigabytes(tmp_path):
    path = tmp_path / "image"
    with open(path, "wb") as file:  # mostly a hole, which takes no room on disk
        file.truncate((1 << 31) + 5)
        file.seek(0, 2)
        file.write(b"end")
    crc = 0
    for size in [1 << 20] * 2048 + [5]:
        crc = zlib.crc32(bytes(size), crc)
    assert file_checksums(str(path))[:2] == ((1 << 31) + 8, f"{zlib.crc32(b'end', crc):08x}")


def test_a_document_is_never_held_whole(tmp_path):
    import tracemalloc

    path = tmp_path / "big.dat"
    with open(path, "w") as file:
        file.write("<datafile>")
        for i in range(600_000):
            file.write(f'<game name="Game {i}"><description>Text of the game {i}</description><rom name="rom {i}" size="{i}"/></game>')
        file.write("</datafile>")
    tracemalloc.start()
    rows = sum(len(batch) for batch in document_rows(str(path)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Some 60 MB of text; rows of one piece and one batch are held at a time.
    assert rows == 600_001 and path.stat().st_size > 55e6
    assert peak < 120e6
