"""Vectorized splitting and hashing of text batches stored in a contiguous UTF-8 buffer."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Approximate amount of text a task processes at a time. Longer texts are not split.
CHUNK_BYTES = 1 << 20

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the ``length`` positions covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return deltas.cumsum()[:-1] > 0


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)


def byte_to_char_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


class Texts:
    """A batch of concatenated texts, each newline-terminated so no word or line spans two."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.raw = b"\n".join([*texts, b""])
        self.bounds = offsets([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.texts)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased. Byte offsets are preserved."""
        return Texts([text.lower() for text in self.texts])

    def mask(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that match any of ``byte_values``."""
        table = np.zeros(256, np.uint8)
        table[np.frombuffer(byte_values, np.uint8)] = 1
        return np.frombuffer(self.raw.translate(table.tobytes()), bool)

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that match any of ``byte_values``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.mask(byte_values)), self.bounds)
        )


class Words:
    """The words of a text batch, split on ``separators``, which must include the newline.

    Word ``i`` spans ``starts[i]`` to ``ends[i]`` and belongs to text ``rows[i]``. Text ``r``
    contains the words from ``bounds[r]`` to ``bounds[r + 1]``.
    """

    def __init__(self, texts: Texts, separators: bytes = WHITE_SPACE):
        edges = np.flatnonzero(np.diff(texts.mask(separators), prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.packed = texts.raw.translate(None, separators)

    def __len__(self) -> int:
        return len(self.starts)

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.rows[mask], minlength=len(self.counts))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][self.rows] - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        distinct, codes = distinct_slices(self.packed, offsets(self.ends - self.starts))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[codes]


def distinct_slices(raw: bytes, bounds: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode the slices between ``bounds``, returning distinct values and indices."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(raw)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def window_hashes(hashes: np.ndarray, remaining: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text."""
    windows = hashes.copy()
    for step in range(1, size):
        windows *= ODD_MULTIPLIER
        windows[:-step] += hashes[step:] * (remaining[:-step] > step)
    return windows


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a text column to a list of bytes, treating nulls as empty."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """Yield a column in order, in chunks of about ``CHUNK_BYTES``, without splitting any text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // CHUNK_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield Texts(as_bytes(column[start:end]))


def map_texts(
    text: Column | str,
    result_type: str,
    make_mapper: Callable[[], Callable[[Texts], pa.Array]],
) -> Column:
    """Map each text to one value with an Arrow UDF.

    ``make_mapper`` is called once per task and returns the function to apply to each chunk.
    """

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for batch in batches:
            mapper = mapper or make_mapper()
            yield from map(mapper, chunks(batch))

    # Prevent the optimizer from duplicating the UDF call in every filter that reads its result.
    return map_batches.asNondeterministic()(text)
