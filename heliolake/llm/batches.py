"""Apply NumPy functions to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text and should fit in CPU cache.
_CHUNK_BYTES = 2**19


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Split a batch into chunks of about 512 KiB, keeping each text intact. Nulls become empty."""
    texts = texts.fill_null(b"")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1),
        len(texts),
    ]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield texts[start:stop].to_numpy(zero_copy_only=False).tolist()


def map_texts(
    func: Callable[[list[bytes]], Mapping[str, Sequence]],
    schema_ddl: str,
    text: Column | str,
) -> Column:
    """Apply ``func`` to chunks of UTF-8 texts in an Arrow UDF and return a struct column.

    ``func`` must return one sequence of values for each field in ``schema_ddl``.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Mapping[str, Sequence]) -> pa.Array:
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(schema)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(func(chunk)) for chunk in chunk_texts(texts)]
        )

    # Mark as nondeterministic, or Spark would inline the UDF into filters and evaluate it twice.
    return process_batch.asNondeterministic()(as_bytes(text))


def as_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes."""
    return (col(text) if isinstance(text, str) else text).cast("string").cast("binary")
