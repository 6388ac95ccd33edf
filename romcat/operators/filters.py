"""Column filters, counts and the verified-dump listing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romcat.functions.quality import VERIFIED_MARK
from romcat.schema import CATALOG_COLUMNS

# Escape character for ILIKE: a control character no filter text uses, so that
# only '%' and '_' are special in the text.
_ESCAPE = "\u0001"


def filter_condition(filters: Mapping[str, str | None] | None, columns=CATALOG_COLUMNS) -> Column:
    """AND of case-insensitive contains tests, one per non-empty filter.

    '%' in a text stands for any run of characters and '_' for one character.
    A column outside the catalogue is refused; non-text columns are compared
    as their decimal text.  No non-empty filter means every row.
    """
    cond = F.lit(True)
    for column, text in (filters or {}).items():
        if column not in columns:
            raise ValueError(f"unknown catalogue column {column!r}")
        if text is None or text == "":
            continue
        pattern = F.lit(f"%{text}%")
        cond = cond & F.ilike(F.col(column).cast("string"), pattern, F.lit(_ESCAPE))
    return cond


def filter_rows(catalog: DataFrame, filters=None) -> DataFrame:
    return catalog.filter(filter_condition(filters))


def count_rows(catalog: DataFrame, filters=None) -> DataFrame:
    """One row ``n``: rows passing the filters."""
    return filter_rows(catalog, filters).agg(F.count(F.lit(1)).alias("n"))


def verified_by_platform(catalog: DataFrame, platform_text: str) -> DataFrame:
    """Rows whose platform contains the text and whose rom name has '[!]'."""
    return catalog.filter(
        F.col("platform").contains(platform_text) & F.col("rom_name").contains(VERIFIED_MARK)
    ).select("game_name", "rom_name")
