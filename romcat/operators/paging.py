"""Pages of the catalogue: offset pages in a chosen order and keyset pages.

An offset page is a top-(offset+limit) selection: every task keeps only its
best offset+limit rows before the merge, so no full sort of the table happens.
Deep offsets grow that bound; keyset pages do not, since the cursor is a
filter pushed below the top-k.  For deep offsets see ``romcat.plans.page_index``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from romcat.operators.catalog import ORDER_COLUMNS, TIE_BREAK, sort_columns
from romcat.operators.filters import filter_condition
from romcat.schema import CATALOG_COLUMNS


def page_order(sort_column: str | None, ascending: bool) -> list[Column]:
    """The sort column, nulls last, if the catalogue has it; then the fixed order."""
    order = []
    if sort_column in CATALOG_COLUMNS:
        c = F.col(sort_column)
        order.append(c.asc_nulls_last() if ascending else c.desc_nulls_last())
    return order + sort_columns(ORDER_COLUMNS)


def _numbered(page: DataFrame, order: list[Column], first: int) -> DataFrame:
    # The page holds at most `limit` rows, so this window runs on a small input.
    w = Window.orderBy(*order)
    return page.select(
        (F.row_number().over(w) + F.lit(first - 1)).cast("bigint").alias("pos"), *CATALOG_COLUMNS
    )


def page(catalog: DataFrame, limit: int, offset: int = 0, filters=None,
         sort_column: str | None = None, ascending: bool = True) -> DataFrame:
    """Rows offset+1 .. offset+limit of the filtered catalogue, with ``pos``.

    Rows are ordered by the sort column (nulls last in both directions) when it
    names a catalogue column, then by the fixed tie-break order.
    """
    order = page_order(sort_column, ascending)
    rows = catalog.filter(filter_condition(filters)).select(*CATALOG_COLUMNS)
    top = rows.orderBy(*order).offset(offset).limit(limit)
    return _numbered(top, order, offset + 1)


def _after(col: str, value) -> Column:
    """Strictly after ``value`` in ascending order with nulls last."""
    c = F.col(col)
    if value is None:
        return F.lit(False)
    return c.isNull() | (c > F.lit(value))


def _same(col: str, value) -> Column:
    c = F.col(col)
    return c.isNull() if value is None else F.coalesce(c == F.lit(value), F.lit(False))


def page_after(catalog: DataFrame, cursor: tuple, limit: int) -> DataFrame:
    """The first ``limit`` rows whose (dat_filename, game_name, rom_name) sorts
    strictly after ``cursor``; ``pos`` counts from 1 within the page."""
    cond = F.lit(False)
    prefix = F.lit(True)
    for col, value in zip(TIE_BREAK, cursor):
        cond = cond | (prefix & _after(col, value))
        prefix = prefix & _same(col, value)
    order = sort_columns(ORDER_COLUMNS)
    top = catalog.filter(cond).select(*CATALOG_COLUMNS).orderBy(*order).limit(limit)
    return _numbered(top, order, 1)
