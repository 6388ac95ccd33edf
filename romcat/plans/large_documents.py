"""Loading XML documents of any size, with memory for a batch of their rows only.

A document is read in pieces, and its rows are written while it is read.  They stay
unseen: the store shows a document's rows only once it has a ledger entry, and that
is written last, if the whole document was well-formed and every size readable.
Otherwise a reject takes its place, however much was written before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.functions.text import path_metadata_columns
from romcat.plans.store import CatalogStore, new_load_id, utc_now
from romcat.session import ship_package
from romcat.sources.large_files import pieces
from romcat.sources.records import BAD_SIZE, MALFORMED_XML, record
from romcat.sources.xml_scan import ROM_ATTRIBUTES, GameReader, row_record

BATCH_ROWS = 50_000
_FIELDS = ("path", "game_name", "description", *ROM_ATTRIBUTES, "content_md5", "error_class", "length")


def document_rows(path: str) -> Iterator[list[tuple]]:
    """The roms of a document in lists of some ``BATCH_ROWS``, then one row that
    says how the document ended: its MD5, the error if any, and its length."""
    rows: list[tuple] = []

    def add(game: dict) -> None:
        about = path, game["_name"], game["description"]
        rows.extend((*about, *(rom[a] for a in ROM_ATTRIBUTES), None, None, None) for rom in game["rom"])

    reader, digest, length, is_sound = GameReader(add), hashlib.md5(), 0, True
    for piece in pieces(path):
        digest.update(piece)
        length += len(piece)
        is_sound = is_sound and reader.read(piece, False)
        while len(rows) >= BATCH_ROWS:
            yield rows[:BATCH_ROWS]
            del rows[:BATCH_ROWS]
    is_sound = is_sound and reader.read(b"", True)
    yield rows
    nothing = (None,) * (2 + len(ROM_ATTRIBUTES))
    yield [(path, *nothing, digest.hexdigest(), None if is_sound else MALFORMED_XML, length)]


def load_large_documents(store: CatalogStore, files: DataFrame) -> str:
    """Load the XML documents that ``files`` (path, modification_time) names, as one
    commit; returns the load's id.  Each document is read once, by one task."""
    ship_package(store.spark)
    schema = pa.schema([(name, pa.int64() if name == "length" else pa.string()) for name in _FIELDS])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for rows in document_rows(path):
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
                        )

    fields = ", ".join(f"{name} {'long' if name == 'length' else 'string'}" for name in _FIELDS)
    about = {name: column for name, column in path_metadata_columns("path").items()}
    found = files.select("path").mapInArrow(read, fields).withColumns(about)
    rom = F.struct("game_name", "description", *ROM_ATTRIBUTES)
    end = record(
        kind=F.lit("end"), path=F.col("path"), fmt=F.lit("xml"), dat_filename=F.col("dat_filename"),
        error_class=F.col("error_class"), length=F.col("length"), content_md5=F.col("content_md5"),
    )
    load_id, run_at = new_load_id(), utc_now()
    store.write_records(found.select(F.when(F.col("length").isNull(), row_record(rom)).otherwise(end).alias("r")).select("r.*"), load_id, run_at)

    written = store.written(load_id)
    counts = written.filter("kind = 'row'").groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("size").isNull()).alias("bad"))
    ends = written.filter("kind = 'end'").select("path", "dat_filename", "error_class", "length", "content_md5")
    ends = ends.join(counts, "path", "left").join(files.select("path", "modification_time"), "path")
    error = F.coalesce("error_class", F.when(F.col("bad") > 0, BAD_SIZE))
    outcome = record(
        kind=F.when(error.isNull(), "file").otherwise("reject"), path=F.col("path"), fmt=F.lit("xml"),
        dat_filename=F.col("dat_filename"), error_class=error, rows=F.when(error.isNull(), F.coalesce("n", F.lit(0))).otherwise(0),
        length=F.col("length"), modification_time=F.col("modification_time"), content_md5=F.col("content_md5"),
    )
    store.write_records(ends.select(outcome.alias("r")).select("r.*"), load_id, run_at)
    store.commit(load_id, "load")
    return load_id
