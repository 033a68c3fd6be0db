"""Store a tokenised corpus as wavelet matrix shards that serve as both training input and a token index.

Each shard is a single-row, Zstandard-compressed Parquet file containing the bit planes and the document ids and
lengths. Writes use Spark's commit protocol, so failed or retried tasks leave no partial shards on any file system.
Documents never span shards, and reading in `shard` order gives the corpus in ascending `doc_id` order.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lesionlake.execution import retain_freed_memory
from lesionlake.llm.corpus import doc_id, text_or_empty
from lesionlake.llm.tokens import BroadcastTokenizer
from lesionlake.llm.wavelet import WaveletMatrix
from lesionlake.llm.words import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    configure_python_workers,
    split_batches,
)
from lesionlake.operators.joins import lookup_join
from lesionlake.operators.ordering import with_running_totals

SHARD_TOKENS = 2**22

_SHARD_BITS, _PARTITIONS_PER_BAND_BITS = 20, 10
_SHARD_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("n_tokens", pa.int64()),
        ("first_doc_id", pa.int64()),
        ("last_doc_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.binary())),
    ]
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenFiles:
    """Tokenise each text, append `end_id`, and write shards of about `shard_tokens` tokens to a new `folder`.

    Null and empty texts encode to just `end_id`. All rows are written, sorted by `doc_id` (nulls first) and then by
    text hash. Texts are never truncated, so a long document produces a larger shard. Other columns are ignored, and
    empty input produces no shards.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file, end_id)

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id, pending = TaskContext.get().partitionId() << _SHARD_BITS, []
        for batch in split_batches(batches, min(SLICE_BYTES, shard_tokens)):
            pending.append(
                (batch["doc_id"].to_pylist(), *tokenizer.encode(batch["text"]))
            )
            if sum(len(token_ids) for _, token_ids, _ in pending) >= shard_tokens:
                yield _build_shard_row(shard_id, pending, tokenizer.max_id.bit_length())
                shard_id, pending = shard_id + 1, []
        if pending:
            yield _build_shard_row(shard_id, pending, tokenizer.max_id.bit_length())

    # The last two keys let range partitioning split rows that share a doc_id, including exact duplicates.
    sort_keys = ("doc_id", "fingerprint", "origin")
    keyed_df = docs.select(
        doc_id(), F.xxhash64(text_or_empty()), F.spark_partition_id(), text_or_empty()
    ).toDF(*sort_keys, "text")
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_df.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
    shards.write.option("maxRecordsPerFile", 1).parquet(folder, compression="zstd")
    return TokenFiles(docs.sparkSession, folder)


class TokenFiles:
    """Query interface for a folder of shards. Each shard is queried locally by the task that reads it."""

    def __init__(self, spark: SparkSession, folder: str):
        configure_python_workers(spark)
        self._shards = spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            folder
        )

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Return each document's `doc_id`, corpus offset `start`, `n_tokens`, `ids_crc32` and, optionally, `ids`.

        The checksum is computed over the decoded token ids as little-endian 32-bit integers.
        """

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            token_ids = shard.matrix.decode().astype("<i4")
            lengths = np.diff(shard.borders)
            yield {
                "shard": np.full(len(lengths), shard.number),
                "doc_id": shard.doc_ids,
                "start": shard.borders[:-1],
                "n_tokens": lengths,
                "ids_crc32": [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(token_ids, shard.borders[1:-1])
                ],
                "ids": to_list_array(token_ids, lengths),
            }

        schema = "shard BIGINT, doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
        decoded_df = _query_shards(
            self._shards, decode_documents, schema + ", ids ARRAY<INT>" * with_ids
        )
        band = F.shiftright("shard", _SHARD_BITS + _PARTITIONS_PER_BAND_BITS)
        shard_ends = with_running_totals(
            self._shards.select("shard", "n_tokens"),
            [],
            ["shard"],
            band,
            {"end": F.col("n_tokens")},
        )
        joined_df = lookup_join(
            decoded_df,
            F.col("shard"),
            shard_ends.selectExpr("shard", "end - n_tokens AS before"),
            "shard",
        )
        return joined_df.withColumn("start", F.expr("before + start")).drop(
            "shard", "before"
        )

    def tokens_of(self, document_id: int, start: int, stop: int) -> DataFrame:
        """Return `position` and `token` for a document's range [`start`, `stop`), pruning unrelated shards."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            for doc_index in pc.indices_nonzero(
                pc.equal(shard.doc_ids, document_id)
            ).to_pylist():
                doc_start, doc_end = shard.borders[doc_index : doc_index + 2]
                positions = np.arange(max(start, 0), min(stop, doc_end - doc_start))
                yield {
                    "position": positions,
                    "token": shard.matrix.access(doc_start + positions),
                }

        candidate_shards = self._shards.where(
            (F.col("first_doc_id") <= document_id)
            & (F.col("last_doc_id") >= document_id)
        )
        return _query_shards(
            candidate_shards, read_tokens, "position BIGINT, token BIGINT"
        )

    def count(self, tokens: Iterable[int]) -> DataFrame:
        """Return `n_occurrences` for each `token` using rank queries. The result is empty if there are no shards."""
        query_tokens = np.array(sorted(set(tokens)), np.int64)

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            yield {"token": query_tokens, "n": shard.matrix.count(query_tokens)}

        counts = _query_shards(self._shards, count_tokens, "token BIGINT, n BIGINT")
        return counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, tokens: Iterable[int]) -> DataFrame:
        """Return the `token`, `doc_id` and document-relative `position` of each occurrence using select queries."""
        query_tokens = sorted(set(tokens))

        def locate_tokens(shard: _Shard) -> Iterator[dict]:
            for token in query_tokens:
                positions = shard.matrix.occurrences(token)
                doc_indices = np.searchsorted(shard.borders, positions, "right") - 1
                yield {
                    "token": np.full(len(doc_indices), token),
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "position": positions - shard.borders[doc_indices],
                }

        return _query_shards(
            self._shards, locate_tokens, "token BIGINT, doc_id BIGINT, position BIGINT"
        )

    def usage(self) -> DataFrame:
        """Return each distinct `token`, its `n_occurrences` and first occurrence (`doc_id`, `position`, `next_token`).

        Uses rank for the count, select for the position and access for the next token, so no shard is fully decoded.
        `next_token` is null at the end of a document. The result is empty if there are no shards.
        """

        def summarise_usage(shard: _Shard) -> Iterator[dict]:
            counts = shard.matrix.count(np.arange(2 ** len(shard.matrix.planes)))
            tokens = np.flatnonzero(counts)
            positions = shard.matrix.first_occurrences(tokens)
            doc_indices = np.searchsorted(shard.borders, positions, "right") - 1
            has_next = positions + 1 < shard.borders[doc_indices + 1]
            yield {
                "shard": np.full(len(tokens), shard.number),
                "token": tokens,
                "n": counts[tokens],
                "doc_id": shard.doc_ids.take(doc_indices),
                "position": positions - shard.borders[doc_indices],
                "next_token": pa.array(
                    shard.matrix.access(positions + has_next), mask=~has_next
                ),
            }

        schema = "shard BIGINT, token BIGINT, n BIGINT, doc_id BIGINT, position BIGINT, next_token BIGINT"
        first_occurrence = [
            F.min_by(name, "shard").alias(name)
            for name in ("doc_id", "position", "next_token")
        ]
        return (
            _query_shards(self._shards, summarise_usage, schema)
            .groupBy("token")
            .agg(F.sum("n").alias("n_occurrences"), *first_occurrence)
        )


class _Shard:
    def __init__(self, row: pa.StructScalar):
        self.matrix = WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py())
        self.number = row["shard"].as_py()
        self.doc_ids = row["doc_ids"].values
        self.borders = lengths_to_offsets(row["doc_lengths"].values.to_numpy())


def _build_shard_row(
    shard_id: int,
    encoded_batches: Sequence[tuple[list, np.ndarray, np.ndarray]],
    n_planes: int,
) -> pa.RecordBatch:
    doc_id_batches, token_ids, lengths = zip(*encoded_batches)
    doc_ids = [document_id for batch in doc_id_batches for document_id in batch]
    non_null_ids = [
        document_id for document_id in doc_ids if document_id is not None
    ] or [None]
    matrix = WaveletMatrix.of(np.concatenate(token_ids), n_planes)
    planes = [plane.packed for plane in matrix.planes]
    row = (
        shard_id,
        matrix.length,
        non_null_ids[0],
        non_null_ids[-1],
        doc_ids,
        np.concatenate(lengths),
        planes,
    )
    return pa.record_batch([[value] for value in row], _SHARD_SCHEMA)


def _query_shards(
    shards: DataFrame, query_fn: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `query_fn` to each shard and return the column batches it yields as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_query(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retain_freed_memory()
        for batch in batches:
            for row in batch.to_struct_array():
                yield from (
                    pa.record_batch(columns, schema=arrow_schema)
                    for columns in query_fn(_Shard(row))
                )

    return shards.mapInArrow(run_query, schema)
