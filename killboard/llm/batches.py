"""Small helpers for functions that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Characters of text that one step works on at a time, whatever the batch size.
SLICE_CHARS = 2_000_000


def slices(texts: list[str | None], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``chars`` characters; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > chars:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def map_rows(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, list]],
             schema: str | StructType, chars_of: str = "text") -> DataFrame:
    """Apply ``rows``, which maps columns of Python values to columns, to bounded slices.

    ``chars_of`` names the text column that bounds a slice's size. The task
    holds one Arrow batch and the values of one slice at a time.
    """
    kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(kind)
        for batch in batches:
            for a, b in slices(batch.column(chars_of).to_pylist()):
                part = batch.slice(a, b - a)
                out = rows({n: part.column(n).to_pylist() for n in part.schema.names})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, kind)
