"""Arrow batches for operators that run Python inside Spark tasks.

Operators append their results to the rows they read, so every other column passes through
untouched. An input column whose name equals a result's (in any case) is replaced by it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text handled at once by one task. Python objects take several times the room of the text,
# so this, not the size of a partition, bounds a worker's memory. One text is never cut.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, text_col: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``max_bytes`` of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def append_columns(
    df: DataFrame, text_col: str, schema: str, start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]
) -> DataFrame:
    """Append the columns of ``schema``; ``start`` runs once per task and returns the function
    that computes them for a slice of rows."""
    added = StructType.fromDDL(schema)
    names = [f.name for f in added]
    taken = {n.lower() for n in names}
    kept = [f for f in df.schema if f.name.lower() not in taken]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, text_col):
                columns = [part.column(f.name) for f in kept] + compute(part)
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + names)

    return df.mapInArrow(run, StructType(kept + list(added)))


def texts(batch: pa.RecordBatch, col: str) -> list[str | None]:
    return batch.column(col).to_pylist()


def utf8(batch: pa.RecordBatch, col: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is an empty text."""
    return pc.fill_null(batch.column(col).cast(pa.binary()), b"").to_pylist()
