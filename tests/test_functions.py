"""Scalar functions on small rows built here, odd cases included."""

import pytest
from romcat.functions.hashes import content_crc32, content_md5, content_sha1
from romcat.functions.size import human_size, parse_size
from romcat.functions.text import (
    clean_filename,
    path_metadata_columns,
    release_tag,
    release_tag_of_text,
    release_year,
    title_of,
)

SIZES = [
    ("1024", 1024), ("1kb", 1024), ("1.5kb", 1024), ("10 mb", 10485760), ("2GB", 2147483648),
    ("5 K", 5120), ("0x10", 16), ("$FF", 255), (" 42 ", 42), ("1,024", 1), ("-5", 5),
    ("512 bytes", 512), ("", 0), (None, 0), ("None", None), ("0xZZZ", None), ("$", None),
    ("0x", None), ("abc", None), ("\t7\t", 7), ("0x7fffffffffffffff", 9223372036854775807),
    ("0x8000000000000000", None), ("12k", 12288), ("3m", 3145728), ("1g", 1073741824),
    ("99999999999999999999", None), ("9999999999 gb", None),
]


def test_parse_size(spark):
    df = spark.createDataFrame([(r,) for r, _ in SIZES], "raw string")
    got = {r.raw: r.size for r in df.select("raw", parse_size("raw").alias("size")).collect()}
    assert got == dict(SIZES)


def test_human_size(spark):
    cases = [(0, "0.00 B"), (1023, "1023.00 B"), (1024, "1.00 KB"), (1152, "1.12 KB"), (1536, "1.50 KB"),
             (1048576, "1.00 MB"), (5 * 1024**4, "5.00 TB"), (1180, "1.15 KB"), (None, None),
             (1047527424, "999.00 MB"), (1073741823, "1024.00 MB"), (3 * 1024**3, "3.00 GB"), (7, "7.00 B")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "size bigint")
    got = [r.t for r in df.select(human_size("size").alias("t")).collect()]
    assert got == [t for _, t in cases]


def test_title_and_year(spark):
    cases = [
        ("Test Game (1986)", "Test Game", 1986), ("Another Game", "Another Game", None),
        ("X (19xx)(Pub)", "X", None), ("Y (1987-03-12) (1990)", "Y", 1990), (None, "Unknown", None),
        ("", "Unknown", None), ("  Spaced  (1991)", "Spaced", 1991), ("(1992) Lead", "", 1992),
        ("Ünïcode Τίτλος (2001)", "Ünïcode Τίτλος", 2001),
    ]
    df = spark.createDataFrame([(n,) for n, _, _ in cases], "name string")
    got = [(r.t, r.y) for r in df.select(title_of("name").alias("t"), release_year("name").alias("y")).collect()]
    assert got == [(t, y) for _, t, y in cases]


def test_path_metadata(spark):
    cases = [
        ("/x/Commodore Amiga/Commodore Amiga - Games - [ADF] (TOSEC-v2020).dat",
         ("Commodore Amiga - Games - [ADF] (TOSEC-v2020).dat", "Commodore Amiga", "Games - [ADF]", "Commodore Amiga")),
        ("Solo.dat", ("Solo.dat", "Solo", "Standard", "")),
        ("/r/S/A - B (tosec-v2020).dat", ("A - B (tosec-v2020).dat", "A", "B (tosec-v2020)", "S")),
        ("/r/S/noext", ("noext", "noext", "Standard", "S")),
    ]
    df = spark.createDataFrame([(p,) for p, _ in cases], "path string")
    meta = path_metadata_columns("path")
    got = [tuple(r) for r in df.select(*[meta[c] for c in ("dat_filename", "platform", "category", "system")]).collect()]
    assert got == [m for _, m in cases]


def test_release_tag_and_clean_filename(spark):
    df = spark.createDataFrame(
        [("/a/X (TOSEC-v2023-05-14).dat",), ("/a/x (tosec-v2022-11-30).Dat",), ("/a/none.dat",),
         ("/home/u/My_Game_(1990).v1.zip",), ("/home/u/noext",)],
        "path string",
    )
    got = [tuple(r) for r in df.select(release_tag("path"), clean_filename("path")).collect()]
    assert got == [
        ("TOSEC-v2023-05-14", "X (TOSEC-v2023-05-14)"), ("tosec-v2022-11-30", "x (tosec-v2022-11-30)"),
        ("Unknown", "none"), ("Unknown", "My Game (1990).v1"), ("Unknown", "noext"),
    ]
    assert release_tag_of_text("/mnt/catalogue/TOSEC-v2023-05-14") == "TOSEC-v2023-05-14"
    assert release_tag_of_text("/mnt/catalogue/latest") == "Unknown"


def test_hashes(spark):
    import hashlib
    import zlib

    blobs = [b"", b"abc", bytes(range(256))]
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "c binary")
    got = [tuple(r) for r in df.select(content_crc32("c"), content_md5("c"), content_sha1("c")).collect()]
    assert got == [(f"{zlib.crc32(b):08x}", hashlib.md5(b).hexdigest(), hashlib.sha1(b).hexdigest()) for b in blobs]
