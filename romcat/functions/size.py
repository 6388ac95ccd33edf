"""Size texts to byte counts, and byte counts to readable text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from romcat.functions.text import WS_CLASS, py_strip

_KIB = 1024
# Hex size: optional sign, optional 0x, hex digits with single '_' between them
# (what a base-16 integer reader accepts once every '$' is removed).
_HEX_BODY = rf"^[{WS_CLASS}]*([+-]?)(?:0x_?)?([0-9a-f]+(?:_[0-9a-f]+)*)[{WS_CLASS}]*$"
_MAX_HEX = "7fffffffffffffff"
_TOO_LARGE = 2**63


def _unit_hit(s: Column, letter: str) -> Column:
    return s.contains(letter + "b") | s.contains(letter + " ") | s.endswith(letter)


def parse_size(raw) -> Column:
    """Bytes of a size text; null marks a text that cannot be read.

    Null or '' is 0.  A text starting with '0x' or '$' is read as base 16 after
    removing every '$'.  Otherwise the first run of digits is multiplied by the
    first unit found: 'kb' / 'k ' / trailing 'k' is 1024, then 'm' and 'g' alike.
    """
    r = F.col(raw) if isinstance(raw, str) else raw
    s = F.lower(py_strip(r))
    hexed = F.replace(s, F.lit("$"), F.lit(""))
    sign = F.regexp_extract(hexed, _HEX_BODY, 1)
    digits = F.regexp_replace(F.regexp_extract(hexed, _HEX_BODY, 2), "_", "")
    digits = F.regexp_replace(digits, "^0+(?=.)", "")
    fits = (F.length(digits) < 16) | ((F.length(digits) == 16) & (digits <= F.lit(_MAX_HEX)))
    magnitude = F.conv(digits, 16, 10).cast("bigint")
    hex_value = F.when(
        F.regexp_like(hexed, F.lit(_HEX_BODY)) & fits,
        F.when(sign == "-", -magnitude).otherwise(magnitude),
    )
    unit = (
        F.when(_unit_hit(s, "k"), F.lit(_KIB))
        .when(_unit_hit(s, "m"), F.lit(_KIB**2))
        .when(_unit_hit(s, "g"), F.lit(_KIB**3))
        .otherwise(F.lit(1))
        .cast("bigint")
    )
    first_digits = F.regexp_extract(s, r"([0-9]+)", 1)
    plain = F.when(first_digits != "", F.try_multiply(first_digits.try_cast("bigint"), unit))
    return (
        F.when(r.isNull() | (r == ""), F.lit(0).cast("bigint"))
        .when(s.startswith("0x") | s.startswith("$"), hex_value)
        .otherwise(plain)
    )


def read_size(text: str | None) -> int | None:
    """``parse_size`` for readers that meet a size text in Python."""
    if not text:
        return 0
    s = text.strip().lower()
    if s.startswith(("0x", "$")):
        found = re.search(_HEX_BODY, s.replace("$", ""))
        size = int(found[1] + found[2], 16) if found else _TOO_LARGE
    else:
        found = re.search("0*([0-9]+)", s)
        units = (_KIB**power for power, x in enumerate("kmg", start=1) if x + "b" in s or x + " " in s or s.endswith(x))
        size = int(found[1]) * next(units, 1) if found and len(found[1]) < 20 else _TOO_LARGE
    return size if abs(size) < _TOO_LARGE else None


def human_size(size) -> Column:
    """Readable size in base-1024 units with two decimals, e.g. '1.50 KB'.

    The value is divided by 1024 until it is below 1024 (at most to TB), then
    rounded half-to-even to two decimals.
    """
    v = (F.col(size) if isinstance(size, str) else size).cast("double")

    def fmt(x: Column, unit: str) -> Column:
        return F.concat(F.format_string("%.2f", F.bround(x, 2)), F.lit(" " + unit))

    out = fmt(v / float(_KIB**4), "TB")
    for power, unit in ((3, "GB"), (2, "MB"), (1, "KB"), (0, "B")):
        scaled = v / float(_KIB**power)
        out = F.when(scaled < 1024.0, fmt(scaled, unit)).otherwise(out)
    return F.when(v.isNotNull(), out)
