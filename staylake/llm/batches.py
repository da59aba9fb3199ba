"""Apply vectorized functions to a text column in size-bounded chunks, without splitting texts."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def to_valid_utf8(column: Column | str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    value = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(value.cast("string"))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to ``chunk_bytes`` plus one text, with nulls as empty text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end].fill_null("")


def map_texts(
    func: Callable[[list[str]], Sequence], return_type: DataType, text: Column
) -> Column:
    """Apply ``func`` to each chunk in an Arrow UDF.

    ``func`` must return one value of type ``return_type`` per input text.
    """
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk.to_pylist()), arrow_type)
            for chunk in text_chunks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return map_chunks(to_valid_utf8(text))
