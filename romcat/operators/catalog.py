"""The catalogue table and its ordering conventions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romcat.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, STAGING_FILENAME

# Fixed order that makes "first row" deterministic: these three columns first,
# then the remaining catalogue columns in table order; ascending, nulls last.
TIE_BREAK = ["dat_filename", "game_name", "rom_name"]
ORDER_COLUMNS = TIE_BREAK + [c for c in CATALOG_COLUMNS if c not in TIE_BREAK]


def from_staged(df: DataFrame) -> DataFrame:
    """Catalogue rows from staged rows (first column named ``filename``)."""
    if "dat_filename" not in df.columns and STAGING_FILENAME in df.columns:
        df = df.withColumnRenamed(STAGING_FILENAME, "dat_filename")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMA.fields])


def order_key(columns=ORDER_COLUMNS, prefix: str = "") -> Column:
    """A struct whose natural ordering is the fixed catalogue order, nulls last.

    Each column is preceded by its null flag, so ``min`` over this struct picks
    the first row of the order.
    """
    parts = []
    for c in columns:
        col = F.col(prefix + c)
        parts.append(col.isNull().alias(f"{c}__null"))
        parts.append(col.alias(c))
    return F.struct(*parts)


def sort_columns(columns=ORDER_COLUMNS) -> list[Column]:
    """orderBy arguments for the fixed catalogue order."""
    return [F.col(c).asc_nulls_last() for c in columns]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical repeated catalogue rows counted once."""
    return df.select(*CATALOG_COLUMNS).dropDuplicates()
