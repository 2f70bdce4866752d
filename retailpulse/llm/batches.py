"""Running a function of texts over a DataFrame in bounded slices.

Arrow batches may hold thousands of rows of any length, so a batch is cut
into slices of bounded text size before its texts become Python strings.  A
task then needs memory for one slice, or for its single longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 2_000_000


def text_slices(batch: pa.RecordBatch, column: int = 0, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices holding at most ``slice_bytes`` of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > slice_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    new: T.StructType,
    make: Callable[[], Callable[[list[str | None]], list[list]]],
    keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns ``new``, computed from the texts of ``text_col``.

    ``make`` runs once per task and returns a function from a slice's texts
    to one list per new column.  ``keep`` names the columns to carry along
    (default: all).  A carried column that has the name of a new one is
    replaced by it; names compare as Spark compares them, without case.
    """
    fresh = {f.name.lower() for f in new.fields}
    carried = [f for f in df.schema.fields if (keep is None or f.name in keep) and f.name.lower() not in fresh]
    schema = T.StructType(carried + new.fields)
    kinds = [to_arrow_type(f.dataType) for f in new.fields]
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for piece in text_slices(batch, slice_bytes=slice_bytes):
                made = compute(piece.column(0).to_pylist())
                arrays = [pa.array(values, type=kind) for values, kind in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(piece.columns[1:] + arrays, names=names)

    source = df.select(F.col(text_col).cast("string").alias("_text"), *[F.col(f"`{f.name}`") for f in carried])
    return source.mapInArrow(run, schema)
