"""Compute the word shingles of each document and their exact document frequencies.

A corpus has roughly as many shingles as words, and most occur only once. Shingles are therefore shuffled as packed
arrays instead of individual rows, and only those shared by multiple documents are returned:

1. Each task splits its documents into blocks, deduplicates the shingles within each block, and hash-partitions them
   into buckets. Even a shingle found in a third of all documents adds only one entry per block to its bucket.
2. Counts are summed within each bucket, and shingles found in two or more documents are shuffled back by block.
3. Within each block, the shared shingles are mapped back to their documents.

Blocks and buckets are bounded in size, and their number scales with the corpus. There are at least as many buckets
as tasks, so the aggregation uses the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lesionlake.execution import get_target_parallelism
from lesionlake.llm.corpus import estimate_partition_count, document_key, text_or_empty
from lesionlake.llm.words import (
    TokenizedWords,
    to_list_array,
    extend_hashes,
    flatten_to_numpy,
    hash_strings,
    lengths_to_offsets,
    configure_python_workers,
    release_memory,
    split_batches,
    hash_windows,
)

# Target input text size per bucket, equivalent to about three million shingles.
BUCKET_TEXT_BYTES = 16 * 2**20

_BLOCK_BITS, _ROW_BITS = 20, 16

_DOCUMENT_KEY_TYPE = pa.struct([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

# Records are shuffled from a block to a bucket and back. For each shingle, `holders` stores the index of the block
# row that contains it, or the negated row count if several do. Those rows are listed in the block's manifest, a
# record with a negative bucket ID that also lists the documents and passes through the aggregation unchanged.
_SHUFFLE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("block", pa.int64()),
        ("shingles", pa.list_(pa.int64())),
        ("holders", pa.list_(pa.int16())),
        ("frequencies", pa.list_(pa.int64())),
        ("keys", pa.list_(_DOCUMENT_KEY_TYPE)),
        ("sizes", pa.list_(pa.int64())),
    ]
)

_SHARED_SHINGLES_SCHEMA = (
    "node BIGINT, key STRUCT<doc_id: BIGINT, fingerprint: BIGINT>, n_shingles BIGINT, "
    "shingles ARRAY<BIGINT>, frequencies ARRAY<BIGINT>"
)


def find_shared_shingles(
    docs: DataFrame, shingle_size: int, bucket_text_bytes: int = BUCKET_TEXT_BYTES
) -> DataFrame:
    """Return a unique `node` ID, the document `key` and the distinct shingle count `n_shingles` for each row of `docs`.

    `shingles` contains the 64-bit hashes of the shingles shared with another row, and `frequencies` the number of
    rows containing each. Both use the same order across the corpus: ascending frequency, then hash.
    """
    configure_python_workers(docs.sparkSession)
    n_buckets = max(
        estimate_partition_count(docs, bucket_text_bytes),
        get_target_parallelism(docs.sparkSession),
    )

    def emit_shuffle_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << _BLOCK_BITS
        for block_id, batch in enumerate(split_batches(batches), first_block_id):
            yield from _partition_shingles(block_id, batch, shingle_size, n_buckets)

    # Sort so that block assignment is deterministic when a task is retried after executor loss.
    texts_df = docs.select(document_key(), text_or_empty()).sortWithinPartitions(
        "key.fingerprint", "key.doc_id"
    )
    shuffle_schema = from_arrow_schema(_SHUFFLE_SCHEMA)
    counts_df = (
        texts_df.mapInArrow(emit_shuffle_records, shuffle_schema)
        .groupBy("bucket")
        .applyInArrow(_count_bucket_shingles, shuffle_schema)
    )
    return counts_df.groupBy("block").applyInArrow(
        _assemble_document_rows, _SHARED_SHINGLES_SCHEMA
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and row index. A non-blank text under `shingle_size` words forms a single shingle."""
    words = TokenizedWords.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    starts = words.window_starts(shingle_size)

    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_size))
    short_starts = lengths_to_offsets(words.counts)[short_rows]
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for position in range(shingle_size - 1):
        has_word = words.counts[short_rows] > position
        short_hashes[has_word] = extend_hashes(
            short_hashes[has_word], word_hashes[short_starts[has_word] + position]
        )

    hashes = np.concatenate(
        [hash_windows(word_hashes, shingle_size)[starts], short_hashes]
    )
    return hashes.view(np.int64), np.concatenate([words.owners[starts], short_rows])


def _partition_shingles(
    block_id: int, batch: pa.RecordBatch, shingle_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    hashes, rows = _hash_shingles(batch["text"], shingle_size)
    codes, unique_hashes = pd.factorize(hashes)
    doc_refs = np.empty(len(unique_hashes), np.int16)
    doc_refs[codes] = rows

    is_repeated = np.bincount(codes)[codes] > 1
    codes, rows = np.divmod(
        pd.unique(codes[is_repeated] * len(batch) + rows[is_repeated]), len(batch)
    )
    doc_counts = np.bincount(codes)[codes]
    codes = codes[doc_counts > 1]
    rows = rows[doc_counts > 1]
    doc_refs[codes] = -doc_counts[doc_counts > 1]
    n_shingles = np.bincount(
        np.concatenate([doc_refs[doc_refs >= 0], rows]), minlength=len(batch)
    )

    manifest = {
        "shingles": unique_hashes[codes],
        "holders": rows,
        "keys": batch["key"],
        "sizes": n_shingles,
    }
    manifest = {
        name: to_list_array(values, [len(values)]) for name, values in manifest.items()
    }
    yield _build_shuffle_batch(bucket=[-1 - block_id], block=[block_id], **manifest)

    buckets = (unique_hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    unique_buckets, lengths = np.unique(buckets, return_counts=True)
    yield _build_shuffle_batch(
        bucket=unique_buckets,
        block=np.full(len(unique_buckets), block_id),
        shingles=to_list_array(unique_hashes[order], lengths),
        holders=to_list_array(doc_refs[order], lengths),
    )


def _build_shuffle_batch(**columns) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["block"]))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _SHUFFLE_SCHEMA.names}
    ).cast(_SHUFFLE_SCHEMA)


def _count_bucket_shingles(parcels: pa.Table) -> pa.Table:
    if parcels["bucket"][0].as_py() < 0:
        return parcels
    release_memory()
    shingles = flatten_to_numpy(parcels["shingles"])
    doc_refs = flatten_to_numpy(parcels["holders"])
    codes = pd.factorize(shingles)[0]
    frequencies = np.bincount(codes, np.maximum(1, -doc_refs))[codes]
    shared_indices = np.flatnonzero(frequencies > 1)
    lengths = np.diff(
        np.searchsorted(
            shared_indices,
            lengths_to_offsets(pc.list_value_length(parcels["shingles"]).to_numpy()),
        )
    )
    shared_counts = _build_shuffle_batch(
        bucket=parcels["bucket"].to_numpy(),
        block=parcels["block"].to_numpy(),
        shingles=to_list_array(shingles[shared_indices], lengths),
        holders=to_list_array(doc_refs[shared_indices], lengths),
        frequencies=to_list_array(
            frequencies[shared_indices].astype(np.int64), lengths
        ),
    )
    return pa.table(shared_counts.filter(lengths > 0))


def _assemble_document_rows(parcels: pa.Table) -> pa.Table:
    release_memory()
    is_manifest = parcels["bucket"].to_numpy() < 0
    manifest = parcels.filter(is_manifest)
    shared_counts = parcels.filter(~is_manifest)
    shingles, doc_refs, frequencies = (
        flatten_to_numpy(shared_counts[name])
        for name in ("shingles", "holders", "frequencies")
    )
    manifest_shingles = flatten_to_numpy(manifest["shingles"])
    n_shingles = flatten_to_numpy(manifest["sizes"])

    is_single_row = doc_refs >= 0
    manifest_frequencies = frequencies[~is_single_row][
        pd.Index(shingles[~is_single_row]).get_indexer(manifest_shingles)
    ]
    shingles = np.concatenate([shingles[is_single_row], manifest_shingles])
    rows = np.concatenate(
        [doc_refs[is_single_row], flatten_to_numpy(manifest["holders"])]
    )
    frequencies = np.concatenate([frequencies[is_single_row], manifest_frequencies])

    order = np.lexsort([shingles, frequencies, rows])
    lengths = np.bincount(rows, minlength=len(n_shingles))
    return pa.table(
        {
            "node": (manifest["block"][0].as_py() << _ROW_BITS)
            + np.arange(len(n_shingles)),
            "key": pc.list_flatten(manifest["keys"]),
            "n_shingles": n_shingles,
            "shingles": to_list_array(shingles[order], lengths),
            "frequencies": to_list_array(frequencies[order], lengths),
        }
    )
