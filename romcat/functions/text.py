"""Name and path functions: titles, years, platforms, release tags.

White space follows the catalogue convention of Unicode white space (the set of
characters ``str.isspace`` accepts), not Spark's ``trim`` which only removes
blanks; tabs and other separators occur around values in real documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes; built from the rule itself.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
# The same set as a regex character class body, as \uXXXX escapes.
WS_CLASS = "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE)

# Release tag in a catalogue file name, e.g. TOSEC-v2023-05-14 (any case).
RELEASE_TAG_PATTERN = r"(?i)(TOSEC-v[0-9]{4}-[0-9]{2}-[0-9]{2})"
# Marker that starts the release part of a catalogue file stem (exact case).
RELEASE_MARKER = "(TOSEC"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Remove surrounding Unicode white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def basename(path) -> Column:
    """Last segment of a '/'-separated path."""
    return F.regexp_extract(_col(path), r"[^/]*$", 0)


def parent_folder(path) -> Column:
    """Segment before the last one; '' for a bare file name."""
    return F.regexp_extract(_col(path), r"([^/]*)/[^/]*$", 1)


def strip_extension(name) -> Column:
    """Name without its last extension (text from the last '.' on)."""
    return F.regexp_replace(_col(name), r"\.[^.]*$", "")


def title_of(game_name) -> Column:
    """Text before the first '(' stripped; 'Unknown' for a null or empty name."""
    g = _col(game_name)
    return F.when(g.isNull() | (g == ""), F.lit("Unknown")).otherwise(
        py_strip(F.substring_index(g, "(", 1))
    )


def release_year(game_name) -> Column:
    """Year of the first '(dddd)' in the name, else null."""
    digits = F.regexp_extract(_col(game_name), r"\(([0-9]{4})\)", 1)
    return F.when(digits != "", digits.cast("int"))


def path_metadata_columns(path) -> dict[str, Column]:
    """dat_filename, platform, category and system derived from a document path."""
    name = basename(path)
    stem = strip_extension(name)
    cut = F.when(
        F.instr(stem, RELEASE_MARKER) > 0, py_strip(F.substring_index(stem, RELEASE_MARKER, 1))
    ).otherwise(stem)
    sep = F.instr(cut, " - ")
    return {
        "dat_filename": name,
        "platform": py_strip(F.substring_index(cut, " - ", 1)),
        "category": F.when(sep > 0, py_strip(F.substr(cut, sep + 3))).otherwise(F.lit("Standard")),
        "system": parent_folder(path),
    }


def release_tag(path) -> Column:
    """Release tag in the last path segment as written, else 'Unknown'."""
    tag = F.regexp_extract(basename(path), RELEASE_TAG_PATTERN, 1)
    return F.when(tag != "", tag).otherwise(F.lit("Unknown"))


def release_tag_of_text(text: str) -> str:
    """The release rule applied to a root folder path given as text."""
    import re

    last = text.rstrip("/").rsplit("/", 1)[-1]
    found = re.search(RELEASE_TAG_PATTERN.replace("(?i)", ""), last, re.IGNORECASE)
    return found.group(1) if found else "Unknown"


def clean_filename(path) -> Column:
    """Search text of a local file: basename without extension, '_' as blank."""
    return F.replace(strip_extension(basename(path)), F.lit("_"), F.lit(" "))
