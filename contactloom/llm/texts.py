"""Vectorized processing of Arrow text batches as a single UTF-8 buffer, avoiding per-word Python objects."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from contactloom.llm.hashing import hash_spans
from contactloom.session import session_settings

# Working memory is proportional to slice size. A slice exceeds this limit only if it holds a single text.
SLICE_BYTES = 512 * 1024
SLICE_ROWS = 2048
BATCH_BYTES = 5 * 1024 * 1024


def byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a lookup table of the byte values matching ``predicate``, for use with ``Texts.flags``."""
    return bytes(predicate(bytes([value])) for value in range(256))


NOT_SPACE = byte_class(lambda byte: not byte.isspace())
ALPHANUMERIC = byte_class(lambda byte: byte.isalnum() or not byte.isascii())
CONTINUATION = byte_class(lambda byte: b"\x80" <= byte < b"\xc0")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    """Wrap ``data`` in a binary array split at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Spans:
    """Byte ranges such as words or lines. The spans of text *i* are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of spans from each span to the end of its text, inclusive."""
        return self.bounds[1:][self.owners] - np.arange(len(self.owners))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values by text."""
        return np.bincount(self.owners, values, len(self.bounds) - 1).astype(
            np.result_type(values, np.int64)
        )


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, each terminated by a newline so that no word or line crosses a text boundary."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build from an Arrow string array, treating nulls as empty strings."""
        encoded = [text or b"" for text in strings.cast(pa.large_binary()).to_pylist()]
        return cls(
            b"\n".join([*encoded, b""]),
            sizes_to_offsets(np.array([len(text) + 1 for text in encoded])),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return Texts(self.data.lower(), self.bounds)

    def flags(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(byte_table), np.bool_)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        offsets = np.searchsorted(starts, self.bounds)
        return Spans(
            starts,
            ends,
            hash_spans(self.data, starts, ends),
            offsets,
            offsets_to_parent_indices(offsets),
        )

    def runs(self, byte_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each maximal run of bytes in a ``byte_class``."""
        edges = np.flatnonzero(np.diff(self.flags(byte_table), prepend=False))
        return edges[::2].copy(), edges[1::2].copy()

    def words(self, byte_table: bytes = NOT_SPACE) -> Spans:
        return self.spans(*self.runs(byte_table))

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the code points in each byte range."""
        continuations = np.flatnonzero(self.flags(CONTINUATION))
        return (
            ends
            - starts
            - np.searchsorted(continuations, ends)
            + np.searchsorted(continuations, starts)
        )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at ``BATCH_BYTES``, since both the JVM and Python hold a batch off-heap."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def slices(strings: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    sizes = pc.binary_length(strings).fill_null(0).to_numpy()
    offsets = sizes_to_offsets(np.maximum(sizes, SLICE_BYTES // SLICE_ROWS))
    start = 0
    while start < len(strings):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[Texts, pa.RecordBatch]]:
    """Yield size-limited slices of each batch's ``text`` column, paired with their source rows."""
    for batch in batches:
        for row_slice in slices(batch["text"], max_bytes):
            yield Texts.of(batch["text"][row_slice]), batch[row_slice]


def apply_text_udf(
    measure: Callable[[Texts], Mapping], schema: str, text: Column | str = "text"
) -> Column:
    """Apply ``measure`` as a struct-valued Arrow UDF. It must return one array per ``schema`` field, in order."""

    @arrow_udf(schema)
    def text_udf(strings: pa.Array) -> pa.Array:
        results = (
            measure(Texts.of(strings[row_slice])) for row_slice in slices(strings)
        )
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    return text_udf((col(text) if isinstance(text, str) else text).cast("string"))
