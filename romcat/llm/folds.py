"""A third of all documents, chosen by key, that no model learns from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Whether the row is kept for measuring: crc32 of the key as text, mod 3, is 1."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def sampled(key: str, rows: int, wanted: int) -> Column:
    """True for about ``wanted`` of ``rows`` rows, the same ones in every run."""
    share, million = min(1.0, wanted / max(rows, 1)), 1_000_000
    number = F.xxhash64(F.col(key), F.lit("sample"))
    place = F.pmod(number, F.lit(million)) * million + F.pmod(F.shiftright(number, 20), F.lit(million))
    return place < int(share * million**2)
