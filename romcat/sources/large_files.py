"""Files of any size, read in pieces by the workers that need them.

Spark hands a file over as one value, which ends at 2 GB.  Disc images and merged
catalogue documents are larger, so here only their paths travel; each file is read
in pieces of a few megabytes by one task, from any storage that its path names.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from romcat.session import ship_package

PIECE = 8 << 20


def _located(path: str) -> tuple[FileSystem | None, str]:
    """The file system of a path and its name there; none for a mounted folder."""
    scheme, colon, rest = path.partition(":")
    if path.startswith("/") or not colon:
        return None, path
    if scheme == "file":
        return None, "/" + rest.lstrip("/")
    return FileSystem.from_uri(path.replace("s3a:", "s3:", 1))


def open_file(path: str) -> BinaryIO:
    """A file open for reading: a plain path, ``file:``, ``hdfs:``, ``s3a:`` and the like."""
    system, name = _located(path)
    return system.open_input_stream(name) if system else open(name, "rb")


@contextmanager
def new_file(path: str) -> Iterator[BinaryIO]:
    """A file open for writing that appears under its name once it is whole, also
    when two attempts of one task write it at the same time."""
    system, name = _located(path)
    part = f"{name}.{uuid.uuid4().hex}.part"
    if system is None:
        os.makedirs(os.path.dirname(name), exist_ok=True)
        with open(part, "wb") as file:
            yield file
        os.replace(part, name)
    else:
        with system.open_output_stream(part) as file:
            yield file
        system.move(part, name)


def pieces(path: str) -> Iterator[bytes]:
    with open_file(path) as file:
        while piece := file.read(PIECE):
            yield piece


def file_checksums(path: str) -> tuple[int, str, str, str]:
    """Length, CRC-32, MD5 and SHA1 of a file, carried from piece to piece."""
    length, crc, md5, sha1 = 0, 0, hashlib.md5(), hashlib.sha1()
    for piece in pieces(path):
        length += len(piece)
        crc = zlib.crc32(piece, crc)
        md5.update(piece)
        sha1.update(piece)
    return length, f"{crc:08x}", md5.hexdigest(), sha1.hexdigest()


def hash_large_files(files: DataFrame, path: str = "path") -> DataFrame:
    """``files`` with ``length``, ``crc``, ``md5`` and ``sha1`` of the file at each path.

    The hashes have the form of those of small files.  A null path has none; a
    file that can't be read fails the job.  Columns of these names are replaced.
    """
    ship_package(files.sparkSession)
    made = ["length", "crc", "md5", "sha1"]
    kept = files.select(*[c for c in files.columns if c not in made])
    at = kept.columns.index(path)
    schema = T.StructType([*kept.schema.fields, *T.StructType.fromDDL("length long, crc string, md5 string, sha1 string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, name in enumerate(batch.column(at).to_pylist()):
                found = (None,) * 4 if name is None else file_checksums(name)
                new = [pa.array([x], kind) for x, kind in zip(found, (pa.int64(), *[pa.string()] * 3), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, *new], [*batch.schema.names, *made])

    return kept.mapInArrow(run, schema)
