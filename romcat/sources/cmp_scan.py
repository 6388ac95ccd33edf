"""Parenthesised-text ("CMP") catalogue documents to catalogue records.

Two dialects:

* line dialect (``cmp_roms``): a stateful line reader.  It goes through a document
  once and finds the rom lines, each with the game name and description in effect;
  Spark takes the attributes out of the lines.
* block dialect (``cmp_block_records``): bracket matching.  Brackets get a
  running depth per document; an opener ``game (`` at depth L is matched with
  the next ``)`` that brings the depth back below L, found with ``lead`` inside
  the partition (path, L).  Block texts are cut out of the document and roms
  are found with regular expressions inside each block.

Both decode invalid UTF-8 bytes as U+FFFD and never reject a document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from romcat.functions.text import WS_CLASS, py_strip, release_year, title_of
from romcat.sources.records import document_columns, record

_WS = f"[{WS_CLASS}]"
# Attribute patterns of a rom entry (keywords in any case).
ROM_NAME_PATTERN = rf'(?is)name{_WS}+"(.*?)"'
SIZE_PATTERN = rf"(?i)size{_WS}+([0-9]+)"
CRC_PATTERN = rf"(?i)crc{_WS}+([0-9a-fA-F]+)"
MD5_PATTERN = rf"(?i)md5{_WS}+([0-9a-fA-F]+)"
SHA1_PATTERN = rf"(?i)sha1{_WS}+([0-9a-fA-F]+)"
# Line dialect: block openers (exact case, one blank), closer and value lines.
LINE_OPENERS = ("game (", "resource (")
LINE_CLOSER = ")"
NAME_LINE = 'name "'
DESCRIPTION_LINE = 'description "'
ROM_LINE = "rom ("
# Block dialect patterns.
GAME_OPEN_TAIL = rf"(?i)game{_WS}*$"
BLOCK_NAME_PATTERN = rf'(?i)name{_WS}+"([^\n]*?)"'
BLOCK_DESCRIPTION_PATTERN = rf'(?i)description{_WS}+"([^\n]*?)"'
# A rom entry ends at the first closing bracket.
ROM_BODY_PATTERN = rf"(?i)rom{_WS}*\(([^)]*)\)"


def decoded_text(content="content") -> Column:
    """Content as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(content).cast("string"))


def _rom_values(body: Column) -> dict[str, Column]:
    def hex_of(pattern):
        return F.regexp_extract(body, pattern, 1)

    size = F.regexp_extract(body, SIZE_PATTERN, 1)
    return {
        "rom_name": F.regexp_extract(body, ROM_NAME_PATTERN, 1),
        "size": F.when(size != "", size.try_cast("bigint")).otherwise(F.lit(0)),
        "crc": hex_of(CRC_PATTERN),
        "md5": hex_of(MD5_PATTERN),
        "sha1": hex_of(SHA1_PATTERN),
        "status": F.lit("good"),
    }


def _row_record(game_name: Column, description: Column, rom: dict[str, Column]) -> Column:
    return record(
        kind=F.lit("row"),
        path=F.col("path"),
        fmt=F.lit("cmp"),
        dat_filename=F.col("dat_filename"),
        platform=F.col("platform"),
        category=F.col("category"),
        game_name=game_name,
        title=title_of(game_name),
        release_year=release_year(game_name),
        description=description,
        system=F.col("system"),
        **rom,
    )


def _file_record(rows: Column) -> Column:
    return record(
        kind=F.lit("file"),
        path=F.col("path"),
        fmt=F.lit("cmp"),
        dat_filename=F.col("dat_filename"),
        rows=rows,
        length=F.col("length"),
        modification_time=F.col("modification_time"),
        content_md5=F.col("content_md5"),
    )


def cmp_roms(text: str) -> Iterator[tuple[str, str, str]]:
    """Name and description of the game, and the line, of each rom in a document.

    A game or resource begins at its opening line and ends with the next opening or
    closing one; the name and description last seen in it belong to a rom.
    """
    is_open, name, description = False, "Unknown", ""
    for found in re.finditer(r"[^\r\n]+", text):
        line = found[0].strip()
        if line.startswith(LINE_OPENERS) or line == LINE_CLOSER:
            is_open, name, description = line != LINE_CLOSER, "Unknown", ""
        elif line.startswith(NAME_LINE):
            name = line[len(NAME_LINE) :].partition('"')[0]
        elif line.startswith(DESCRIPTION_LINE):
            description = line[len(DESCRIPTION_LINE) :].partition('"')[0]
        elif is_open and line.startswith(ROM_LINE) and re.search(ROM_NAME_PATTERN, line):
            yield name, description, line


def line_values(game_name: Column, description: Column, line: Column) -> dict[str, Column]:
    """The values of the catalogue row that a rom's line gives."""
    about = {"game_name": game_name, "title": title_of(game_name), "release_year": release_year(game_name)}
    return about | {"description": description} | _rom_values(line)


BLOCK_ROM_NAME_PATTERN = rf'(?i)name{_WS}+"([^\n]*?)"'
BRACKET_SPLIT = r"(?<=[()])|(?=[()])"


def _block_ranges(docs: DataFrame) -> DataFrame:
    """Per document: the (start, length) of every matched game block's text."""
    pieces = docs.select("path", F.posexplode(F.split("text", BRACKET_SPLIT)).alias("idx", "piece"))
    by_doc = Window.partitionBy("path").orderBy("idx")
    before = by_doc.rowsBetween(Window.unboundedPreceding, -1)
    delta = F.when(F.col("piece") == "(", 1).when(F.col("piece") == ")", -1).otherwise(0)
    placed = pieces.select(
        "path",
        "idx",
        "piece",
        F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).alias("offset"),
        F.sum(delta).over(by_doc).alias("depth"),
        F.lag("piece").over(by_doc).alias("prev_piece"),
    )
    brackets = placed.filter(F.col("piece").isin("(", ")")).select(
        "path",
        "idx",
        "piece",
        "offset",
        F.when(F.col("piece") == "(", F.col("depth")).otherwise(F.col("depth") + 1).alias("level"),
        ((F.col("piece") == "(") & F.coalesce(F.regexp_like("prev_piece", F.lit(GAME_OPEN_TAIL)), F.lit(False))).alias(
            "opens_game"
        ),
    )
    same_level = Window.partitionBy("path", "level").orderBy("idx")
    matched = brackets.select(
        "path",
        "offset",
        "opens_game",
        F.lead("piece").over(same_level).alias("next_piece"),
        F.lead("offset").over(same_level).alias("next_offset"),
    ).filter(F.col("opens_game") & (F.col("next_piece") == ")"))
    return matched.groupBy("path").agg(
        F.collect_list(
            F.struct(
                (F.col("offset") + 2).alias("start"),
                (F.col("next_offset") - F.col("offset") - 1).alias("len"),
            )
        ).alias("ranges")
    )


def cmp_block_records(files: DataFrame) -> DataFrame:
    """Records of CMP documents read by bracket-matched game blocks."""
    docs = files.select(*document_columns(), decoded_text().alias("text")).drop("content")
    ranges = _block_ranges(docs)
    blocks = docs.join(ranges, "path", "left").select(
        "path", "dat_filename", "platform", "category", "system", "length", "modification_time", "content_md5",
        F.explode_outer(F.transform(F.coalesce("ranges", F.array()), lambda r: F.substring(
            "text", r["start"], r["len"]))).alias("block"),
    )
    named = blocks.select(
        "*",
        F.when(F.regexp_like("block", F.lit(BLOCK_NAME_PATTERN)), F.regexp_extract("block", BLOCK_NAME_PATTERN, 1))
        .otherwise(F.lit("Unknown"))
        .alias("game_name"),
        F.regexp_extract("block", BLOCK_DESCRIPTION_PATTERN, 1).alias("description"),
        F.explode_outer(F.regexp_extract_all("block", F.lit(ROM_BODY_PATTERN), 1)).alias("body"),
    )
    is_row = F.col("body").isNotNull() & F.regexp_like("body", F.lit(BLOCK_ROM_NAME_PATTERN))
    per_doc = Window.partitionBy("path")
    counted = named.select(
        "*",
        is_row.alias("is_row"),
        F.count(F.when(is_row, 1)).over(per_doc).alias("file_rows"),
        F.row_number().over(per_doc.orderBy(F.col("block").asc_nulls_first(), "body")).alias("rn"),
    )
    rom = _rom_values(F.col("body"))
    rom["rom_name"] = F.regexp_extract("body", BLOCK_ROM_NAME_PATTERN, 1)
    row = _row_record(F.col("game_name"), F.col("description"), rom)
    out = counted.select(
        F.when(F.col("is_row"), row).alias("row_rec"),
        F.when(F.col("rn") == 1, _file_record(F.col("file_rows"))).alias("file_rec"),
    )
    return out.select(F.explode(F.array_compact(F.array("row_rec", "file_rec"))).alias("r")).select("r.*")
