"""Helpers for applying Python functions to a text column in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20

TextBatchFunction = Callable[[pa.Array], Iterable[Sequence]]


def map_text_batches(
    df: DataFrame,
    added_ddl: str,
    make_batch_fn: Callable[[], TextBatchFunction],
    column: str = "text",
) -> DataFrame:
    """Append the columns declared in ``added_ddl``, computed from a text column without a shuffle.

    Each task calls ``make_batch_fn`` once. The returned function receives about ``BATCH_BYTES`` of text
    per call, with nulls replaced by empty strings, and yields one tuple of new values per text.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in split_batches(batches, column):
            batch_fn = batch_fn or make_batch_fn()
            for field, values in zip(
                arrow_schema, zip(*batch_fn(batch[column].fill_null(""))), strict=True
            ):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch

    return df.mapInArrow(process_partition, StructType([*df.schema, *added_schema]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``BATCH_BYTES`` of the text column."""
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch[column]), BATCH_BYTES):
            yield batch[chunk]


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text, or empty bytes for null."""
    return texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [raw.decode(errors="replace") for raw in as_bytes(texts)]


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash ``uint64`` values with the bijective SplitMix64 mixing function."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
