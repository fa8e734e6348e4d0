"""Conversions between Arrow list columns and NumPy arrays, for use inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return a column as a single contiguous Arrow array."""
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def to_matrix(column: ArrowColumn, dtype: type | None = np.float64) -> np.ndarray:
    """Convert equal-length lists to matrix rows. ``dtype=None`` preserves the element type."""
    values = to_contiguous_array(column).flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype).reshape(
        len(column), len(values) // max(len(column), 1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_arrays(**arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize named arrays of any lengths into a single binary value that is opaque to Spark."""
    return _serialize(arrays, None)


def pack_arrays_compressed(arrays: dict[str, np.ndarray | pa.Array]) -> bytes:
    """Like ``pack_arrays``, with zstd for on-disk storage. Spark's codec barely compresses numeric data."""
    return _serialize(arrays, "zstd")


def _serialize(arrays: dict[str, np.ndarray | pa.Array], codec: str | None) -> bytes:
    batch = pa.record_batch(
        {name: to_list_array(array, [len(array)]) for name, array in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(value: pa.BinaryScalar | bytes) -> dict[str, pa.Array]:
    """Deserialize packed arrays. This is zero-copy unless they were compressed."""
    batch = pa.ipc.open_stream(
        value.as_buffer() if isinstance(value, pa.Scalar) else value
    ).read_next_batch()
    return {name: batch[name].values for name in batch.schema.names}


def join_indices(keys: pa.Array, ids: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching row indices from a null-safe inner join of ``keys`` and ``ids``."""
    keys = pc.dictionary_encode(keys, null_encoding="encode")
    left = pa.table({"code": keys.indices, "key": np.arange(len(keys))})
    right = pa.table(
        {"code": pc.index_in(ids, keys.dictionary), "id": np.arange(len(ids))}
    )
    joined = left.join(right, "code", join_type="inner", use_threads=False)
    return joined["key"].to_numpy(), joined["id"].to_numpy()


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products in double precision. Identical rows give bitwise-identical results."""
    return np.einsum(
        "ij,ij->i", np.asarray(left, np.float64), np.asarray(right, np.float64)
    )


def add_intercept_column(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones, so the Gram matrix also contains the row count and column sums."""
    return np.column_stack([np.ones(len(matrix)), matrix])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are left unchanged."""
    norms = np.sqrt(row_dots(matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1.0)
