"""Arrow UDF helpers for processing whole texts with bounded memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 1 << 21

# Per-row overhead, covering the working memory that even an empty text needs.
_ROW_BYTES = 2048


def apply_to_texts(
    text: Column | str,
    make_batch_fn: Callable[[], Callable[[pa.Array], Sequence]],
    result_type: str,
) -> Column:
    """Apply a batch function to a text column, one result per row. Nulls become empty strings.

    `make_batch_fn` runs once per task. The function it returns receives chunks of about 2 MB;
    an individual text is never split, regardless of its length.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            results = [
                pa.array(batch_fn(chunk), arrow_type)
                for chunk in iter_text_chunks(texts)
            ]
            yield pa.concat_arrays(results)

    return process_batches(make_valid_utf8(coalesce(text, lit(""))))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in chunks of about 2 MB."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // _CHUNK_BYTES)) + 1
    for start, stop in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:stop]
