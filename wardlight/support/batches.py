"""Convert Arrow batches to NumPy arrays and sum model-sized arrays across partitions."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.support.scratch import cached
from wardlight.support.sizing import estimate_input_bytes, get_small_input_threshold

VALUES_PER_CHUNK = 65_536
TREE_FAN_IN = 64
MAX_TRACKED_ROWS = 500_000
MAX_UNMERGED_BYTES = 128 * 1024 * 1024

_PACKED_COLUMN = "packed_batch"
_CHUNK_SCHEMA = "slab int, total binary"


class SparseRows(NamedTuple):
    """A batch of sparse row vectors in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a (width, k) matrix and return an (n_rows, k) matrix."""
        return self._product(self.columns, matrix, self.rows, self.n_rows)

    def transposed_times(self, matrix: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transpose by an (n_rows, k) matrix and return a (width, k) matrix."""
        return self._product(self.rows, matrix, self.columns, width)

    def only(self, selector: np.ndarray) -> "SparseRows":
        """Return the same rows with only the entries selected by a boolean mask or index array."""
        return self._make([self.n_rows, *(array[selector] for array in self[1:])])

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows in the given order. The indices must be distinct."""
        new_positions = np.full(self.n_rows, -1)
        new_positions[row_indices] = np.arange(len(row_indices))
        reindexed = self._replace(
            n_rows=len(row_indices), rows=new_positions[self.rows]
        )
        return reindexed.only(reindexed.rows >= 0)

    def dense(self, width: int, dtype=np.float64) -> np.ndarray:
        """Convert to a dense matrix, filling missing entries with 0."""
        matrix = np.zeros((self.n_rows, width), dtype)
        matrix[self.rows, self.columns] = self.values
        return matrix

    def _product(self, gather_indices, matrix, scatter_indices, length) -> np.ndarray:
        result = np.empty((matrix.shape[1], length))
        for i, vector in enumerate(np.ascontiguousarray(matrix.T)):
            result[i] = np.bincount(
                scatter_indices, self.values * vector[gather_indices], length
            )
        return result.T


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return the list lengths and flattened elements of an Arrow list column."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return np.diff(lists.offsets.to_numpy()), lists.flatten()


def to_sparse_rows(indices: pa.Array, values: pa.Array | None = None) -> SparseRows:
    """Build sparse rows from index and value columns. If `values` is omitted, every entry is 1."""
    lengths, columns = flatten_lists(indices)
    entries = (
        np.ones(len(columns)) if values is None else flatten_lists(values)[1].to_numpy()
    )
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return SparseRows(len(lengths), rows, columns.to_numpy().astype(np.intp), entries)


def to_matrix(lists: pa.Array, dtype=np.float64) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    lengths, elements = flatten_lists(lists)
    width = lengths.max(initial=0)
    if (lengths != width).any():
        raise ValueError("the vectors differ in length")
    return elements.to_numpy().astype(dtype, copy=False).reshape(len(lengths), width)


def to_lists(array: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column with one (possibly nested) list per row."""
    n_rows, width, *inner_dims = array.shape
    elements = array.reshape(n_rows * width, *inner_dims)
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, to_lists(elements) if inner_dims else elements
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start, ..., start + length - 1`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_slices(batch, n_rows: int) -> Iterator:
    """Yield slices of an Arrow batch or array to limit the memory used by dense operations."""
    return (batch.slice(start, n_rows) for start in range(0, len(batch), n_rows))


@contextmanager
def resident(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` as serialised Arrow batches to avoid converting rows on every training pass.

    The result can only be read through `map_batches`, `sum_batches` and `sum_partitions`.
    """

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({_PACKED_COLUMN: [sink.getvalue().to_pybytes()]})

    with cached(
        df.mapInArrow(serialise_batches, f"{_PACKED_COLUMN} binary")
    ) as packed_df:
        yield packed_df


def map_batches(
    df: DataFrame, transform: Callable[[Iterator], Iterable], schema: str
) -> DataFrame:
    """Apply `mapInArrow` to the non-empty batches of a regular or `resident` DataFrame."""
    is_packed = df.columns == [_PACKED_COLUMN]

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if is_packed:
            streams = (
                pa.ipc.open_stream(row.as_buffer())
                for rows in batches
                for row in rows[0]
            )
            batches = (batch for stream in streams for batch in stream)
        yield from transform(batch for batch in batches if batch.num_rows)

    return df.mapInArrow(transform_partition, schema)


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each partition in groups of roughly `MAX_TRACKED_ROWS` rows.

    Duplicates across groups may remain. This needs no shuffle or state, so it works on streams.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            next_batches = islice(batches, MAX_TRACKED_ROWS // len(first_batch))
            table = pa.Table.from_batches([first_batch, *next_batches])
            grouped = table.group_by(table.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return map_batches(df, deduplicate, df.schema)


def sum_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `summarise(batch)`, an array of the given shape, over all batches of `df`."""
    return sum_partitions(df, lambda batches: sum(map(summarise, batches)), shape)


def sum_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    max_unmerged_bytes: int = MAX_UNMERGED_BYTES,
) -> np.ndarray:
    """Sum the arrays of the given shape that `summarise` computes from each partition's batches.

    The arrays are split into chunks and merged by a two-level tree aggregation, so the driver
    receives one array regardless of the partition count. If the input is small enough for a few
    tasks whose arrays total at most `max_unmerged_bytes`, those arrays are collected directly.
    """
    size = math.prod(shape)

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.ravel(summarise(batches))
        starts = range(0, size, VALUES_PER_CHUNK) if total.any() else ()
        return _chunks_to_batches(
            {start: total[start : start + VALUES_PER_CHUNK] for start in starts}
        )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _chunks_to_batches(_sum_chunks(batches))

    max_direct_tasks = max(1, min(TREE_FAN_IN, max_unmerged_bytes // max(1, 8 * size)))
    if estimate_input_bytes(df) < max_direct_tasks * get_small_input_threshold(
        df.sparkSession
    ):
        chunks = map_batches(
            df.coalesce(max_direct_tasks), compute_partial_sum, _CHUNK_SCHEMA
        )
    else:
        chunks = (
            map_batches(df, compute_partial_sum, _CHUNK_SCHEMA)
            .withColumn("branch", F.spark_partition_id() % TREE_FAN_IN)
            .repartition("slab", "branch")
            .mapInArrow(merge_chunks, _CHUNK_SCHEMA)
            .repartition("slab")
            .mapInArrow(merge_chunks, _CHUNK_SCHEMA)
        )
    result = np.zeros(size)
    for start, chunk in _sum_chunks(chunks.toArrow().to_batches()).items():
        result[start : start + VALUES_PER_CHUNK] = chunk
    return result.reshape(shape)


def _chunks_to_batches(chunks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for start, chunk in chunks.items():
        total = chunk.astype(np.float64, copy=False).tobytes()
        yield pa.record_batch({"slab": pa.array([start], pa.int32()), "total": [total]})


def _sum_chunks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    chunks = {}
    for batch in batches:
        for start, total in zip(batch["slab"].to_pylist(), batch["total"]):
            chunks[start] = chunks.get(start, 0.0) + np.frombuffer(total.as_buffer())
    return chunks
