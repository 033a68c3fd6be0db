"""Pack documents into training sequences using best-fit decreasing bin packing (Ding et al., 2024).

Documents longer than the context window are split into full windows and a remainder; shorter ones are never split.
The pieces are hash-partitioned into groups of bounded size, so the number of groups grows with the corpus. Within a
group, pieces are placed longest first, each into the open sequence with the least remaining capacity that fits it.
Token ids go through a single shuffle.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lesionlake.llm.corpus import estimate_partition_count, doc_id, text_or_empty
from lesionlake.llm.tokens import BroadcastTokenizer
from lesionlake.llm.words import (
    to_list_array,
    lengths_to_offsets,
    release_memory,
    split_batches,
)

# Target amount of text per packing group, equivalent to a few thousand pieces.
GROUP_TEXT_BYTES = 16 * 2**20

_PIECE_METADATA_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*_PIECE_METADATA_COLUMNS, "salt")),
        ("ids", pa.binary()),
    ]
)
_SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, n_tokens BIGINT, "
    f"pieces ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in (*_PIECE_METADATA_COLUMNS, 'offset'))}>>, input_ids ARRAY<INT>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 2048,
    eos_id: int = 1,
    pad_id: int = 0,
    group_text_bytes: int = GROUP_TEXT_BYTES,
) -> DataFrame:
    """Return one row per sequence: a unique `sequence_id`, `n_tokens` (excluding padding), `pieces` and `input_ids`.

    Each document is tokenized and terminated with `eos_id`. A piece records its `doc_id`, its `start` and `length` in
    the document, the checksum `ids_crc32` of its ids as little-endian 32-bit integers, the document's token count
    `doc_tokens`, and its `offset` in the sequence. Sequences are padded to `window` unless their length is a power of two.

    A null or empty text is encoded as just `eos_id`. All rows are packed, including those with null or duplicate ids,
    and other columns are ignored. Pieces of equal length are placed in `doc_id` order. Empty input produces no sequences.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file, eos_id)
    id_type = tokenizer.id_type

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_into_pieces(batches, tokenizer, window)

    def pack_pieces(pieces: pa.Table) -> pa.Table:
        return _pack_group(pieces, window, pad_id, id_type)

    group_id = F.pmod(
        F.xxhash64("doc_id", "start", "ids_crc32", "salt"),
        F.lit(estimate_partition_count(docs, group_text_bytes)),
    )
    pieces = docs.select(doc_id(), text_or_empty()).mapInArrow(
        split_documents, from_arrow_schema(_PIECE_SCHEMA)
    )
    return (
        pieces.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(pack_pieces, _SEQUENCE_SCHEMA)
    )


class CapacitySegmentTree:
    """Segment tree that indexes sequences by remaining capacity. Each node stores the maximum capacity in its subtree."""

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, sequence_id: int, capacity: int) -> None:
        self._by_room[capacity].append(sequence_id)
        self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` tokens and return its id and remaining capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._first_leaf
        sequence_id = self._by_room[capacity].pop()
        self._update(capacity)
        return sequence_id, capacity

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._largest[node] = capacity if self._by_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def pack_best_fit(lengths: Sequence[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces by best fit in the given order, and return the zero-based sequence id and offset of each."""
    open_sequences = CapacitySegmentTree(window)
    n_sequences = 0
    placements = []
    for length in lengths:
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            n_sequences,
            window,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        open_sequences.add(sequence_id, capacity - length)
        placements.append((sequence_id, window - capacity))
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], tokenizer: BroadcastTokenizer, window: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into pieces of at most `window` tokens, salting duplicate rows to avoid skew.

    The salt counter only advances for rows with the same id and tokens. Those rows are interchangeable, so a retried
    task sends the same pieces to each group regardless of input order.
    """
    seen_counts = Counter()
    partition_id = TaskContext.get().partitionId()
    for batch in split_batches(batches):
        ids, lengths = tokenizer.encode(batch["text"])
        rows = []
        for document_id, tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, np.cumsum(lengths)[:-1])
        ):
            row_key = (document_id, xxhash.xxh3_64_intdigest(tokens))
            salt = seen_counts[row_key] and (partition_id << 32) + seen_counts[row_key]
            seen_counts[row_key] += 1
            for start in range(0, len(tokens), window):
                piece = tokens[start : start + window]
                checksum = zlib.crc32(piece.astype("<u4"))
                rows.append(
                    (
                        document_id,
                        start,
                        len(piece),
                        checksum,
                        len(tokens),
                        salt,
                        piece.tobytes(),
                    )
                )
        yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)


def _pack_group(
    pieces: pa.Table, window: int, pad_id: int, id_type: np.dtype
) -> pa.Table:
    release_memory()
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in _PIECE_METADATA_COLUMNS),
        ]
    )
    lengths = pieces["length"].to_numpy()
    sequence_ids, offsets = pack_best_fit(lengths.tolist(), window)

    n_tokens = np.bincount(sequence_ids, lengths).astype(np.int64)
    padded_lengths = np.where(np.bitwise_count(n_tokens) == 1, n_tokens, window)
    input_ids = np.full(padded_lengths.sum(), pad_id, np.int32)
    for start, length, ids in zip(
        lengths_to_offsets(padded_lengths)[sequence_ids] + offsets,
        lengths,
        pieces["ids"],
    ):
        input_ids[start : start + length] = np.frombuffer(ids.as_buffer(), id_type)

    metadata = (
        pieces.select(_PIECE_METADATA_COLUMNS)
        .append_column("offset", [offsets])
        .take(np.argsort(sequence_ids, kind="stable"))
    )
    return pa.table(
        {
            "sequence_id": (pieces["group"][0].as_py() << 32)
            + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "pieces": to_list_array(
                metadata.to_struct_array().combine_chunks(), np.bincount(sequence_ids)
            ),
            "input_ids": to_list_array(input_ids, padded_lengths),
        }
    )
