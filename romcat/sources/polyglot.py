"""Mixed folders: each document parsed by its sniffed format.

Documents are first hash-partitioned by path: one shuffle of whole documents,
which spreads them over all tasks however few splits the listing arrives in.
After that every document is read in its own task; unknown ones become rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.sources.cmp_scan import cmp_block_records
from romcat.sources.detect import format_of
from romcat.sources.document_rows import document_records
from romcat.sources.records import RECORD_COLUMNS, catalog_rows, document_columns
from romcat.sources.xml_scan import GAME_ELEMENTS

LINE_DIALECT = "line"
BLOCK_DIALECT = "block"


# Document bytes one parse task should receive at most, about.  Parsed rows and
# lines carry their document's columns and take many times the memory of its text.
DOCUMENT_BYTES_PER_TASK = 8 * 1024 * 1024


def document_partitions(files: DataFrame) -> int:
    """Partitions the documents are spread over.

    At least the session's shuffle partitions, so a small listing still keeps
    every core busy (adaptive execution does not merge an explicit count), and
    enough that a task gets some 8 MiB of documents.  The total comes
    from the ``length`` column alone.
    """
    spark = files.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    return max(floor, -(-int(total) // DOCUMENT_BYTES_PER_TASK))


def spread(files: DataFrame, tasks: int = 1) -> DataFrame:
    """The documents of a listing, dealt out to ``tasks`` tasks at least."""
    columns = files.select("path", "length", "modification_time", "content")
    return columns.repartition(max(document_partitions(files), tasks), "path")


def records_of_format(files: DataFrame, fmt: str, dialect: str = LINE_DIALECT) -> DataFrame:
    """Records of the documents of one format, 'xml' or 'cmp'; others are passed over."""
    return _records(spread(files).filter(format_of("content") == fmt), (fmt,), dialect)


def scan_records(files: DataFrame, dialect: str = LINE_DIALECT, tasks: int = 1) -> DataFrame:
    """Records (rows, file outcomes, rejects) of every document in ``files``, read
    by ``tasks`` tasks at least.

    ``dialect='line'`` reads XML games and machines and CMP line by line;
    ``dialect='block'`` is the older reader: XML games directly under the root
    only, CMP by bracket-matched blocks.
    """
    if dialect not in (LINE_DIALECT, BLOCK_DIALECT):
        raise ValueError(f"unknown dialect {dialect!r}")
    return _records(spread(files, tasks), ("xml", "cmp", "unknown"), dialect)


def _records(files: DataFrame, formats: tuple[str, ...], dialect: str) -> DataFrame:
    """Records of documents that have one of the formats."""
    docs = files.select(*document_columns(), format_of("content").alias("fmt"))
    if dialect == LINE_DIALECT:
        return document_records(docs, GAME_ELEMENTS)
    # The block matcher needs windows of its own and a join back to the document text.
    blocks = cmp_block_records(docs.filter("fmt = 'cmp'").select("path", "length", "modification_time", "content"))
    if formats == ("cmp",):
        return blocks
    others = document_records(docs.filter("fmt <> 'cmp'"), ("game",))
    return others if "cmp" not in formats else others.unionByName(blocks.select(*RECORD_COLUMNS))


def polyglot_rows(files: DataFrame, dialect: str = LINE_DIALECT) -> DataFrame:
    """Catalogue rows of a mixed folder with their source path and format."""
    return catalog_rows(scan_records(files, dialect))
