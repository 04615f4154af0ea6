"""Run NumPy code over the Arrow batches of a DataFrame in chunks of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows, each holding about ``chunk_bytes`` in the string or binary column ``by``."""
    return map_partitions(
        df, lambda batches: map(func, chunks(batches, by, chunk_bytes)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition. It yields lists of columns in ``schema`` order, which are cast to its types."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def chunks(
    batches: Iterable[pa.RecordBatch], by: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty chunks that exceed ``chunk_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy().astype(np.int64)
        chunk_starts = find_run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign the boundaries of batches sorted by ``key`` so that no key spans two batches."""
    pending = []
    for batch in batches:
        last_group_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for values in keys:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
