"""Work on groups of rows that may be of any size, in blocks of bounded size.

A group is dealt into chunks, and each pair of its chunks makes one block, so
every pair of rows meets in exactly one block while no task ever holds a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from romcat.session import scratch_folder, ship_package


def written(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written to the shared working folder and read again: computed
    once, safe from lost executors, and of a size that the planner knows."""
    folder = scratch_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def in_blocks(table: DataFrame, row_key: str, chunks: Column) -> DataFrame:
    """Each row once for every block it belongs to: ``block`` (the two chunks)
    and ``chunk`` (its own), for a group dealt into ``chunks`` chunks."""
    own = F.pmod(F.xxhash64(F.col(row_key), F.lit("chunk")), F.greatest(chunks, F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.greatest(chunks, F.lit(1)).cast("int") - 1)
    return table.withColumn("chunk", own).withColumn("_other", F.explode(others)).withColumn(
        "block", F.struct(F.least("chunk", "_other").alias("a"), F.greatest("chunk", "_other").alias("b"))
    ).drop("_other")


def map_groups(table: DataFrame, keys: list[str], fields: str, function: Callable[[list[dict]], list[tuple]]) -> DataFrame:
    """``function`` of the rows of each group, which must be of bounded size.
    Many small groups share an Arrow batch, and one group may span several."""
    ship_package(table.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield from batch.slice(at, 500).to_pylist()

    def pack(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for _, group in groupby(rows(batches), key=lambda r: [r[k] for k in keys]):
            found += function(list(group))
            if len(found) >= 10_000:
                yield pack(found)
                found = []
        yield pack(found)

    return table.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


class Union:
    """Union-find over the rows of one block."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        """True if the two were apart."""
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y
