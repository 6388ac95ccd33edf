"""Reading documents of known format, one at a time, into catalogue records.

A document's rows are passed on in batches once its end is reached and sound.  Until
then they wait in Arrow's compact form, so a task needs memory for little more than
the text of its largest document, and no row is sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.session import ship_package
from romcat.sources.cmp_scan import cmp_roms, decoded_text, line_values
from romcat.sources.records import RECORD_COLUMNS, UNKNOWN_FORMAT, Refused, record
from romcat.sources.xml_scan import GAME_ELEMENTS, ROM_ATTRIBUTES, row_values, xml_roms

BATCH_ROWS = 10_000
# What each row repeats of its document, what only the document's own record has, and
# what a rom has: its attributes and size in an XML document, its line in a CMP one.
_ABOUT = dict.fromkeys(("path", "fmt", "dat_filename", "platform", "category", "system"), "string")
_OUTCOME = {"length": "long", "modified": "long", "content_md5": "string", "error_class": "string", "rows": "long"}
_ROM = dict.fromkeys(("game_name", "description", *ROM_ATTRIBUTES), "string") | {"size": "long", "line": "string"}
_FIELDS = _ABOUT | _OUTCOME | _ROM
_SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in _FIELDS.items()])


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)


def _roms(fmt: str, content: bytes | None, text: str | None, elements: tuple[str, ...]) -> Iterator[tuple]:
    """The values of ``_ROM`` for each rom of a document."""
    if fmt == "xml":
        return ((*rom, None) for rom in xml_roms(content, elements))
    if fmt == "cmp":
        nothing = (None,) * (len(ROM_ATTRIBUTES) + 1)
        return ((name, description, *nothing, line) for name, description, line in cmp_roms(text))
    raise Refused(UNKNOWN_FORMAT)


def document_records(docs: DataFrame, elements: tuple[str, ...] = GAME_ELEMENTS) -> DataFrame:
    """The records of every document: its rows, and one that says how it ended.

    ``docs`` has the columns of ``document_columns`` and fmt.  CMP documents are read
    line by line; ``elements`` is for XML documents, as ``xml_roms`` takes it.
    """
    ship_package(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple] = []
        for batch in batches:
            for i in range(batch.num_rows):
                *about, content, text = (column[i].as_py() for column in batch.columns)
                of_row = (*about[: len(_ABOUT)], *(None,) * len(_OUTCOME))
                full: list[pa.RecordBatch] = []
                rows: list[tuple] = []
                error = None
                try:
                    roms = _roms(about[1], content, text, elements)
                    while len(rows := [(*of_row, *rom) for rom in islice(roms, BATCH_ROWS)]) == BATCH_ROWS:
                        full.append(_packed(rows))
                except Refused as refused:
                    full, rows, error = [], [], str(refused)
                count = len(full) * BATCH_ROWS + len(rows)
                yield from full
                ready += [*rows, (*about, error, count, *(None,) * len(_ROM))]
                if len(ready) >= BATCH_ROWS:
                    yield _packed(ready)
                    ready = []
        if ready:
            yield _packed(ready)

    fmt = F.col("fmt")
    found = docs.select(
        *_ABOUT, "length", F.unix_micros(F.col("modification_time").cast("timestamp")), "content_md5",
        F.when(fmt == "xml", F.col("content")), F.when(fmt == "cmp", decoded_text()),
    ).mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in _FIELDS.items()))

    is_row, nothing = F.col("rows").isNull(), F.lit(None)
    always = {x: F.col(x) for x in _ABOUT} | {"kind": F.when(is_row, "row").when(F.col("error_class").isNull(), "file").otherwise("reject")}
    outcome = {x: F.col(x) for x in _OUTCOME if x != "modified"} | {"modification_time": F.timestamp_micros("modified")}
    of_xml = row_values(F.struct("game_name", "description", *ROM_ATTRIBUTES), F.col("size"))
    of_line = line_values(F.col("game_name"), F.col("description"), F.col("line"))
    rom = {x: F.when(is_row & (fmt == "xml"), of_xml[x]).when(is_row, of_line.get(x, nothing)) for x in of_xml}
    return found.select(record(**always, **outcome, **rom).alias("r")).select(*[f"r.{x}" for x in RECORD_COLUMNS])
