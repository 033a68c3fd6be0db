"""Batch-encode texts to token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lesionlake.llm.words import (
    flatten_to_numpy,
    concat_string_bytes,
    lengths_to_offsets,
    configure_python_workers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Size limit of each Python worker's chunk cache: about a million words and their token ids.
_REMEMBERED_BYTES = 32 * 2**20
_CHUNKS_PER_RUN = 256


class BroadcastTokenizer:
    """Tokenizer for use in Spark tasks. The file is read once and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str | None, end_id: int):
        """Load the tokenizer from `path`, defaulting to the byte-level vocabulary in `TOKENIZER_DIR`."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        configure_python_workers(spark)
        self._definition = spark.sparkContext.broadcast(definition)
        self.end_id = end_id
        self.max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.id_type = np.min_scalar_type(self.max_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text lengths, both including an `end_id` after each text."""
        token_ids, lengths = _create_encoder(self._definition.value).encode(texts)
        return (
            np.insert(token_ids.astype(self.id_type), np.cumsum(lengths), self.end_id),
            lengths + 1,
        )


class _Encoder:
    """Encoder that passes full texts directly to the tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        token_ids = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
        )
        return flatten_to_numpy(token_ids), token_ids.value_lengths().to_numpy()


class _ChunkEncoder(_Encoder):
    """Caching encoder for byte-level tokenizers, which never merge across word boundaries.

    Splits texts at word ends and tokenises only cache misses, giving the same ids as `_Encoder` many times faster.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self._chunks = self._ids = pa.array([], pa.binary())
        self._ages = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = concat_string_bytes(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = _split_bytes(data, chunk_offsets).dictionary_encode()
        packed_ids, packed_offsets = concat_string_bytes(
            self._recall(chunks.dictionary).take(chunks.indices)
        )
        return (
            packed_ids.view(np.uint32),
            np.diff(packed_offsets[np.searchsorted(chunk_offsets, text_offsets)]) // 4,
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return packed token ids for distinct `chunks`, encoding cache misses and evicting LRU entries when full."""
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[hit_indices]] = hit_indices
        uncached_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(uncached_chunks)
        )

        self._chunks = pa.concat_arrays([self._chunks, uncached_chunks])
        self._ids = pa.concat_arrays([self._ids, self._encode_chunks(uncached_chunks)])
        self._ages = np.append(self._ages + 1, np.zeros(len(uncached_chunks), np.int32))
        self._ages[hit_indices] = 0
        packed_ids = self._ids.take(cache_indices)
        if (cache_bytes := self._chunks.nbytes + self._ids.nbytes) > _REMEMBERED_BYTES:
            most_recent = np.argsort(self._ages, kind="stable")[
                : int(0.8 * len(self._ages) * _REMEMBERED_BYTES / cache_bytes)
            ]
            self._chunks, self._ids, self._ages = (
                array.take(most_recent)
                for array in (self._chunks, self._ids, self._ages)
            )
        return packed_ids

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode runs of chunks that meet at word boundaries, then split the ids per chunk by byte length."""
        data, offsets = concat_string_bytes(chunks)
        is_run_start = ~_word_end_mask(data)[offsets] | (
            np.arange(len(offsets)) % _CHUNKS_PER_RUN == 0
        )
        token_ids, _ = super().encode(
            _split_bytes(data, offsets[is_run_start]).cast(pa.string())
        )
        return _split_bytes(
            token_ids,
            4
            * np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), offsets
            ),
        )


@lru_cache(maxsize=1)
def _create_encoder(definition: str) -> _Encoder:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each Spark task has only one core.
    return (_ChunkEncoder if _splits_after_words(json.loads(definition)) else _Encoder)(
        definition
    )


def _splits_after_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    incompatibilities = [
        definition.get("normalizer"),
        pre_tokenizer["add_prefix_space"],
        ByteLevel.alphabet() - model["vocab"].keys(),
    ]
    incompatibilities += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in definition.get("added_tokens", ()):
        incompatibilities += [token["lstrip"], token["rstrip"], token["single_word"]]
        incompatibilities += [
            _word_end_mask(np.frombuffer(token["content"].encode(), np.uint8)).any()
        ]
    return not any(incompatibilities)


def _split_bytes(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 `data` where the byte-level pre-tokenizer is guaranteed to split.

    The mask has one entry per byte plus one for the end offset. It marks a space or newline after a visible character,
    and a comma or full stop after a lowercase ASCII letter. Visible characters are non-space printable ASCII and
    two-byte characters from U+00C0 onwards.
    """
    after_visible = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_lowercase = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    current = data[1:]
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_word_end[1:-1] |= after_lowercase & (
        (current == ord(",")) | (current == ord("."))
    )
    return is_word_end
