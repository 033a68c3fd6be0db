"""Vectorized tokenization of text batches into flat arrays, so tasks loop over the vocabulary at most."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from lesionlake.workspace import ship_package

# Limits on the text a task processes at once, to bound its temporary arrays. An oversized text gets its own slice.
SLICE_BYTES, SLICE_ROWS = 4 * 2**20, 10_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def configure_python_workers(spark: SparkSession) -> None:
    """Ship the package to executors and limit Arrow batches to about one slice, unless the session sets its own limit.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES * 3 // 4)


def release_memory() -> None:
    """Release unused Arrow memory to the OS and switch Arrow to the system allocator, which NumPy also uses.

    Python workers are reused, so memory retained after one stage counts against the executor in the next.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each with at most `max_bytes` or a single text. Texts must not be null."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    release_memory()
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class TokenizedWords:
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace and flattened in order."""

    vocabulary: pa.Array  # Distinct words.
    codes: np.ndarray  # Vocabulary index of each word.
    owners: np.ndarray  # Index of the text that contains each word.
    counts: np.ndarray  # Number of words in each text.

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(texts)), tokens.value_lengths().to_numpy()
        )
        non_empty = codes != encoded.dictionary.index("").as_py()
        text_indices = text_indices[non_empty]
        return cls(
            encoded.dictionary,
            codes[non_empty],
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that lies within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def concat_string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets. Strings must not be null."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the strings and the length of each. Strings must not be null."""
    utf32_bytes = concat_string_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(strings).to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each sequence hash."""
    mixed = (hashes ^ values) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every sliding window of `width` unsigned values."""
    n_windows = max(0, len(values) - width + 1)
    hashes = np.full(n_windows, _HASH_MULTIPLIER)
    for shift in range(width):
        hashes = extend_hashes(hashes, values[shift : shift + n_windows])
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
