"""Pages at any depth, from a copy of the catalogue that is kept in order.

A page deep in a table is a large top-k selection, and each page repeats it.  A
sorted copy is made once: ranges of the order, each in its own folder, and the
number of rows before each range.  A page then reads only the ranges it lies in.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from romcat.operators.paging import page, page_order
from romcat.schema import CATALOG_COLUMNS, CATALOG_SCHEMA

_RANGE = T.StructField("range", T.IntegerType())


class PageIndex:
    """A catalogue sorted by one column, with its usual tie-break, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, sort_column: str | None = None, ascending: bool = True):
        self.spark, self.root = spark, root.rstrip("/")
        self.sort_column, self.ascending = sort_column, ascending

    def build(self, catalog: DataFrame, rows_per_range: int = 1_000_000) -> PageIndex:
        """Write the sorted copy, then its range table: without one it is unfinished.
        For filtered pages, build from the filtered catalogue."""
        order = page_order(self.sort_column, self.ascending)
        ranges = max(1, math.ceil(catalog.count() / rows_per_range))
        dealt = catalog.select(*CATALOG_COLUMNS).repartitionByRange(ranges, *order)
        placed = dealt.withColumn("range", F.spark_partition_id()).sortWithinPartitions("range", *order)
        placed.write.partitionBy("range").parquet(f"{self.root}/rows")
        # One row for each range: a window without partitions stays small.
        before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        sizes = self._rows().groupBy("range").agg(F.count(F.lit(1)).alias("size"))
        starts = sizes.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
        starts.coalesce(1).write.parquet(f"{self.root}/ranges")
        return self

    def _rows(self) -> DataFrame:
        schema = T.StructType([*CATALOG_SCHEMA.fields, _RANGE])
        return self.spark.read.schema(schema).parquet(f"{self.root}/rows")

    def page(self, limit: int, offset: int = 0) -> DataFrame:
        """Rows offset+1 .. offset+limit with their place ``pos``, as ``paging.page``
        returns them; beyond the last row there are none."""
        ranges = self.spark.read.schema("range int, size long, start long").parquet(f"{self.root}/ranges")
        # As many as the page touches: one or two, unless the page itself is huge.
        touched = ranges.filter((F.col("start") < offset + limit) & (F.col("start") + F.col("size") > offset))
        chosen = touched.orderBy("start").collect()
        start = chosen[0].start if chosen else offset
        rows = self._rows().filter(F.col("range").isin([r["range"] for r in chosen]))
        found = page(rows, limit, offset - start, None, self.sort_column, self.ascending)
        return found.withColumn("pos", F.col("pos") + start)
