"""Catalogue rows as XML catalogue documents, one for each catalogue file.

A document is written while its rows arrive, sorted by game, so its size is bound by
no memory.  Values come back from the document as they were: null and empty stay
apart, and blanks and line ends survive.  Characters that XML cannot hold become
U+FFFD.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romcat.schema import CATALOG_COLUMNS
from romcat.session import ship_package
from romcat.sources.large_files import new_file
from romcat.sources.listing import read_folder
from romcat.sources.polyglot import polyglot_rows

_NOT_XML = re.compile(r"[^\t\n\r\x20-\uD7FF\uE000-\uFFFD\U00010000-\U0010FFFF]")
_REFERENCES = str.maketrans({x: f"&#{ord(x)};" for x in "&<>\"\t\n\r"})


def _escaped(text: str) -> str:
    return _NOT_XML.sub("\uFFFD", text).translate(_REFERENCES)


def _attributes(**values) -> str:
    return "".join(f' {name}="{_escaped(str(x))}"' for name, x in values.items() if x is not None)


def document_text(rows: Iterator[dict]) -> Iterator[str]:
    """The text of a document with these rows; neighbours of one game share an element."""
    yield '<?xml version="1.0" encoding="UTF-8"?>\n<datafile>\n'
    for (name, description), roms in groupby(rows, key=itemgetter("game_name", "description")):
        yield f"<game{_attributes(name=name)}>\n"
        # In a catalogue no description stands for '', and an empty one for null.
        if description != "":
            yield f"<description>{_escaped(description or '')}</description>\n"
        for r in roms:
            about = {x: r[x] for x in ("size", "crc", "md5", "sha1", "status")}
            yield f"<rom{_attributes(name=r['rom_name'], **about)}/>\n"
        yield "</game>\n"
    yield "</datafile>\n"


def write_xml_documents(rows: DataFrame, folder: str) -> int:
    """Write the catalogue ``rows`` below ``folder``, each into the document named by
    its ``dat_filename``; returns the number of documents.  Rows without one are left out."""
    ship_package(rows.sparkSession)
    named = rows.filter(F.col("dat_filename").isNotNull()).select(*CATALOG_COLUMNS)
    sorted_rows = named.repartition("dat_filename").sortWithinPartitions("dat_filename", "game_name", "description", "rom_name")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (r for batch in batches for at in range(0, batch.num_rows, 1000) for r in batch.slice(at, 1000).to_pylist())
        for name, members in groupby(every, key=itemgetter("dat_filename")):
            with new_file(f"{folder}/{name.replace('/', '_')}") as file:
                file.writelines(x.encode() for x in document_text(members))
            yield pa.RecordBatch.from_pydict({"name": [name]})

    return sorted_rows.mapInArrow(write, "name string").count()


def read_xml_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue rows of all documents below ``folder``, half-written ones excepted.
    Spark never reads files whose own name begins with ``_`` or a dot."""
    return polyglot_rows(read_folder(spark, folder).filter(~F.col("path").endswith(".part")))
