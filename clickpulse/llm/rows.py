"""Apply a function over blocks of rows in Arrow tasks while keeping every input column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickpulse.llm.text import BLOCK_BYTES, blocks


def with_computed(df: DataFrame, column: str, added: str,
                  start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
                  limit: int = BLOCK_BYTES, keep: bool = True) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from blocks of rows.

    ``start`` runs once per task and returns the function that computes the new columns of a
    block. A block holds about ``limit`` bytes of ``column``. An input column that has the name of
    an added one (in any case) is replaced. Without ``keep``, ``column`` itself is left out.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new} | (set() if keep else {column.lower()})
    kept = [f for f in df.schema if f.name.lower() not in taken]
    schema = StructType(kept + list(new))
    names, at = [f.name for f in schema], [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for block in blocks(batches, column, limit):
            yield pa.RecordBatch.from_arrays([block.column(i) for i in at] + compute(block), names=names)

    return df.mapInArrow(task, schema)
