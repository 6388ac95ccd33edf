"""Format sniffing from the head of a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Markers searched in the lower-cased first 1,024 characters.
XML_MARKERS = ("<?xml", "<datafile", "<mame")
CMP_MARKERS = ("clrmamepro", "rom (", "game (")
HEAD_CHARS = 1024
# Bytes decoded first; 1,024 characters need at most 4,096 bytes of valid UTF-8.
_HEAD_BYTES = 4 * HEAD_CHARS
_REPLACEMENT = "�"


def _lenient_text(binary: Column) -> Column:
    """UTF-8 text with invalid bytes dropped."""
    return F.replace(F.make_valid_utf8(binary.cast("string")), F.lit(_REPLACEMENT), F.lit(""))


def head_text(content="content") -> Column:
    """First 1,024 characters of the leniently decoded content, lower-cased.

    Only the first 4 KiB are decoded unless invalid bytes leave fewer than
    1,024 characters there, in which case the whole content is decoded.
    """
    c = F.col(content) if isinstance(content, str) else content
    prefix = _lenient_text(F.substring(c, 1, _HEAD_BYTES))
    whole = _lenient_text(c)
    enough = (F.octet_length(c) <= _HEAD_BYTES) | (F.char_length(prefix) > HEAD_CHARS)
    text = F.when(enough, prefix).otherwise(whole)
    return F.lower(F.substring(text, 1, HEAD_CHARS))


def format_of(content="content") -> Column:
    """'xml', 'cmp' or 'unknown'."""
    head = head_text(content)

    def any_of(markers):
        cond = F.lit(False)
        for m in markers:
            cond = cond | (F.instr(head, m) > 0)
        return cond

    return (
        F.when(any_of(XML_MARKERS), F.lit("xml"))
        .when(any_of(CMP_MARKERS), F.lit("cmp"))
        .otherwise(F.lit("unknown"))
    )


def detect_format(files: DataFrame) -> DataFrame:
    """path and format of each file."""
    return files.select("path", format_of("content").alias("format"))
