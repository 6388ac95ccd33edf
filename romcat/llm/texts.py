"""Running a Python function over every text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from romcat.session import ship_package


def map_texts(
    table: DataFrame, keys: list[str], text: str, fields: str, start: Callable[[], Callable[[str], tuple]]
) -> DataFrame:
    """The columns ``keys`` of each row, then ``fields`` (DDL) as the function
    made by ``start`` returns them for its text; null counts as empty.

    ``start`` runs once a task, so what it builds is shared by the task's rows.
    Other columns are never read, whatever their names.
    """
    ship_package(table.sparkSession)
    rows = table.select(*keys, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            # A thousand texts at a time keeps long ones from piling up.
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                made = list(zip(*map(work, part.column(part.num_columns - 1).to_pylist()), strict=True))
                kept = [part.column(i).cast(arrow.field(i).type) for i in range(len(keys))]
                new = [pa.array(x, arrow.field(len(keys) + i).type) for i, x in enumerate(made)]
                yield pa.RecordBatch.from_arrays([*kept, *new], schema=arrow)

    return rows.mapInArrow(run, schema)


class Memo(dict):
    """``function`` of each word, for up to ``limit`` words.  When half of them are
    new, those not asked for since are forgotten, so frequent ones stay.  Words of
    over a hundred characters are rare and not kept, so memory stays bounded."""

    def __init__(self, function: Callable, limit: int = 500_000):
        super().__init__()
        self.function, self.limit, self.older = function, limit, {}

    def __missing__(self, key):
        if isinstance(key, str) and len(key) > 100:
            return self.function(key)
        if 2 * len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        self[key] = value
        return value
