"""XML catalogue documents to catalogue records.

Python workers read documents with an event parser: it finds games at any depth,
follows the encoding that a document declares and refuses whatever is not
well-formed.  A document contributes all of its rows or none: malformed XML or any
unreadable size rejects the whole document (see ``romcat.sources.document_rows``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romcat.functions.size import parse_size, read_size
from romcat.functions.text import release_year, title_of
from romcat.session import ship_package
from romcat.sources.records import BAD_SIZE, MALFORMED_XML, Refused, record

ROM_ATTRIBUTES = ("_name", "_size", "_crc", "_md5", "_sha1", "_status")
# Elements that hold games in a document; the older dialect knows the first
# only, and only right under the root.
GAME_ELEMENTS = ("game", "machine")
# Bytes that are parsed before their roms are passed on.
PIECE = 1 << 20


class GameReader:
    """Hands each game of a document to ``finished`` when it ends."""

    def __init__(self, finished: Callable[[dict], None]):
        self._finished = finished
        self._path: list[dict | None] = []  # the open elements; games by their entry
        self._described: list[int] = []  # depth of the description being read
        self._parser = expat.ParserCreate()
        self._parser.buffer_text = True
        self._parser.StartElementHandler = self._start
        self._parser.EndElementHandler = self._end
        self._parser.CharacterDataHandler = self._text

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        path = self._path
        parent, game = path[-1] if path else None, None
        if tag in GAME_ELEMENTS:
            game = {"element": tag, "under_root": len(path) == 1, "_name": attributes.get("name"), "description": None, "rom": []}
        elif parent and tag == "rom":
            parent["rom"].append({a: attributes.get(a[1:]) for a in ROM_ATTRIBUTES})
        self._described.clear()  # text after an inner element is not the description's own
        if parent and tag == "description" and parent["description"] is None:
            parent["description"] = ""
            self._described.append(len(path))
        path.append(game)

    def _end(self, tag: str) -> None:
        game = self._path.pop()
        self._described.clear()
        if game:
            self._finished(game)

    def _text(self, data: str) -> None:
        if self._described:
            self._path[self._described[0] - 1]["description"] += data

    def read(self, piece: bytes, is_last: bool) -> bool:
        """Read on; False if the document is not well-formed."""
        try:
            self._parser.Parse(piece, is_last)
        except (expat.ExpatError, LookupError, ValueError):  # the last two: an unknown encoding
            return False
        return True


def xml_roms(content: bytes, elements: tuple[str, ...] = GAME_ELEMENTS) -> Iterator[tuple]:
    """Name and description of the game, the attributes and the size in bytes of each rom.

    ``elements`` picks the element names that hold games: all of them for the current
    dialect, 'game' right under the root for the older one.  Ends with ``Refused`` if the
    document is not well-formed or any size in it, also of other games, is unreadable.
    """
    roms: list[tuple] = []
    unreadable = 0

    def add(game: dict) -> None:
        nonlocal unreadable
        is_wanted = game["element"] in elements and (elements == GAME_ELEMENTS or game["under_root"])
        for rom in game["rom"]:
            size = read_size(rom["_size"])
            unreadable += size is None
            if is_wanted:
                roms.append((game["_name"], game["description"], *(rom[a] for a in ROM_ATTRIBUTES), size))

    reader = GameReader(add)
    for at in range(0, len(content) + 1, PIECE):
        if not reader.read(content[at : at + PIECE], at + PIECE > len(content)):
            raise Refused(MALFORMED_XML)
        yield from roms
        roms.clear()
    if unreadable:
        raise Refused(BAD_SIZE)


def _description(d: Column) -> Column:
    """No description element gives '', an empty one gives null."""
    return F.when(d.isNull(), F.lit("")).when(d == "", F.lit(None)).otherwise(d)


def row_values(r: Column, size: Column) -> dict[str, Column]:
    """The values of a rom's catalogue row, from its attributes, game_name and description."""
    name = r["game_name"]
    return {
        "game_name": name,
        "title": title_of(name),
        "release_year": release_year(name),
        "description": _description(r["description"]),
        "rom_name": r["_name"],
        "size": size,
        "crc": r["_crc"],
        "md5": r["_md5"],
        "sha1": r["_sha1"],
        "status": F.coalesce(r["_status"], F.lit("good")),
    }


def row_record(r: Column) -> Column:
    """The catalogue row of a rom, beside its document's path metadata."""
    about = {x: F.col(x) for x in ("path", "dat_filename", "platform", "category", "system")}
    return record(kind=F.lit("row"), fmt=F.lit("xml"), **about, **row_values(r, parse_size(r["_size"])))


def xml_size_texts(files: DataFrame) -> DataFrame:
    """Distinct raw size texts of rom elements in well-formed XML documents."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                sizes: set[str | None] = set()
                reader = GameReader(lambda game: sizes.update(rom["_size"] for rom in game["rom"]))
                if content.is_valid and reader.read(content.as_py(), True):
                    yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.string())], ["raw"])

    return files.select("content").mapInArrow(read, "raw string").distinct()
