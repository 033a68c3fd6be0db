"""Tests for tokenisation, sequence packing and token files."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lesionlake.llm import tokens as encoding
from lesionlake.llm.packing import pack_best_fit, pack_documents
from lesionlake.llm.queries import packing_layout, token_file_contents, token_usage
from lesionlake.llm.token_files import write_token_files
from lesionlake.llm.wavelet import WaveletMatrix
from tests.llm.texts import (
    checksum,
    documents,
    sorted_rows,
    make_text,
    token_ids,
    tokenizer,
    with_edge_case_rows,
)
from tests.tables import read_table_rows


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 50_000)
    parts = [
        *"   \n\n\t\r.,'asZ09éß\u00a0\u0085\u2003\u3000\x1c漢\U0001f600",
        "'ll",
        "the",
        "<|endoftext|>",
        "...",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(4000)]
    encoder = encoding._create_encoder(tokenizer(vocabulary).to_str())
    for batch in (texts, texts[:50], texts[:50], [""], texts[::-1]):
        ids, lengths = encoder.encode(pa.array(["skipped", *batch])[1:])
        expected = [
            tokenizer(vocabulary).encode(text, add_special_tokens=False).ids
            for text in batch
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_each_chunk_is_assigned_to_best_fit_sequence(case):
    window, lengths = case
    capacities = []
    for length, sequence, offset in zip(lengths, *pack_best_fit(lengths, window)):
        if not any(capacity >= length for capacity in capacities):
            capacities.append(window)
        assert (
            capacities[sequence]
            == window - offset
            == min(capacity for capacity in capacities if capacity >= length)
        )
        capacities[sequence] -= length


def expected_chunks(rows, window: int) -> list[tuple]:
    return sorted_rows(
        (
            doc_id,
            start,
            len(ids[start : start + window]),
            checksum(ids[start : start + window]),
            len(ids),
        )
        for doc_id, ids in ((doc_id, token_ids(text, 1)) for doc_id, text in rows)
        for start in range(0, len(ids), window)
    )


def test_sequences_contain_every_token_once_and_are_padded(spark):
    rows = with_edge_case_rows(
        [
            *(make_text(n, n % 40) for n in range(1, 300)),
            make_text(0, 50_000),
            " a" * 63,
        ]
    )
    sequences = pack_documents(
        documents(spark, rows), window=64, pad_id=7, group_text_bytes=100_000
    ).collect()
    assert sorted_rows(
        chunk[:5] for row in sequences for chunk in row.pieces
    ) == expected_chunks(rows, 64)
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ends = np.cumsum([chunk.length for chunk in row.pieces]).tolist()
        assert [chunk.offset for chunk in row.pieces] == [0, *ends[:-1]] and ends[
            -1
        ] == row.n_tokens
        assert all(
            checksum(row.input_ids[c.offset : c.offset + c.length]) == c.ids_crc32
            for c in row.pieces
        )
        assert row.input_ids[row.n_tokens :] == [7] * (
            0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        )


def test_duplicate_rows_do_not_skew_packing_groups(spark):
    sequences = pack_documents(
        documents(spark, [(1, "0123456789")] * 4000), group_text_bytes=5000
    ).collect()
    group_sizes = Counter(
        row.sequence_id >> 32 for row in sequences for _ in row.pieces
    )
    assert (
        group_sizes.total() == 4000
        and len(group_sizes) == 8
        and max(group_sizes.values()) < 600
    )


def test_packing_is_independent_of_row_order_on_task_retry(spark):
    docs = documents(
        spark, [((None, 7)[n % 2], make_text(n, 5 + n % 30)) for n in range(200)]
    )
    first_attempt, retry = (
        sorted(
            pack_documents(
                docs.sortWithinPartitions("text", ascending=ascending),
                group_text_bytes=5000,
            ).collect()
        )
        for ascending in (True, False)
    )
    assert first_attempt == retry


def test_packing_layout_has_high_utilisation(spark, small_dir):
    chunks = packing_layout(spark, small_dir).collect()
    rows = [
        (document["doc_id"], document["text"])
        for document in read_table_rows(small_dir, "documents")
    ]
    assert sorted_rows(chunk[:5] for chunk in chunks) == expected_chunks(rows, 2048)
    assert sum(chunk.length for chunk in chunks) > 0.995 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )


@settings(deadline=None, max_examples=60)
@given(
    st.sampled_from([1, 3, 8, 16, 17]),
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 3000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_source_array(n_planes, length, seed):
    rng = np.random.default_rng(seed)
    tokens = np.array([0, 2**n_planes - 1, *rng.integers(0, 2**n_planes, 6)])
    ids = rng.choice(tokens[:6], length).astype(np.min_scalar_type(2**n_planes - 1))
    matrix = WaveletMatrix.of(ids, n_planes)
    query_tokens = [*tokens.tolist(), 2**n_planes, -1]
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    assert matrix.count(np.array(query_tokens)).tolist() == [
        ids.tolist().count(token) for token in query_tokens
    ]
    assert all(
        matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        for token in query_tokens
    )
    unique_ids, first_positions = np.unique(ids.astype(np.int64), return_index=True)
    assert matrix.first_occurrences(unique_ids).tolist() == first_positions.tolist()


def reference_token_usage(encoded) -> list[tuple]:
    """Return each token's count and first occurrence, given (doc_id, token IDs) pairs in storage order."""
    counts, first_occurrences = Counter(), {}
    for doc_id, ids in encoded:
        counts.update(ids)
        for position, (token, next_token) in enumerate(zip(ids, [*ids[1:], None])):
            first_occurrences.setdefault(token, (doc_id, position, next_token))
    return sorted((token, n, *first_occurrences[token]) for token, n in counts.items())


def test_token_files_round_trip_and_support_access_count_and_locate(spark, tmp_path):
    rows = with_edge_case_rows(
        [*(make_text(n, n) for n in range(1, 80)), make_text(0, 50_000)]
    )
    files = write_token_files(
        documents(spark, rows), str(tmp_path / "shards"), shard_tokens=1500
    )
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 5

    encoded = [(doc_id, token_ids(text, 0)) for doc_id, text in rows]
    stored = files.documents().orderBy("start").collect()
    assert sorted_rows((row.doc_id, row.ids) for row in stored) == sorted_rows(encoded)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored[:-1])]
    ).tolist()

    tokens = [0, encoded[9][1][3], 50_256]
    occurrences = [
        (token, doc_id, pos)
        for doc_id, ids in encoded
        for pos, token in enumerate(ids)
        if token in tokens
    ]
    assert sorted_rows(files.occurrences(tokens).collect()) == sorted_rows(occurrences)
    assert dict(files.count(tokens).collect()) == {
        token: sum(row[0] == token for row in occurrences) for token in tokens
    }
    assert files.tokens_of(40, 5, 9999).collect() == list(enumerate(encoded[40][1]))[5:]
    assert sorted(files.usage().collect()) == reference_token_usage(
        (row.doc_id, row.ids) for row in stored
    )


def test_token_usage_counts_and_locates_every_token(
    spark, small_dir, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    encoded = sorted(
        (row["doc_id"], token_ids(row["text"], 0))
        for row in read_table_rows(small_dir, "documents")
    )
    assert sorted(token_usage(spark, small_dir).collect()) == reference_token_usage(
        encoded
    )
    assert (
        write_token_files(documents(spark, []), str(tmp_path / "none"))
        .usage()
        .isEmpty()
    )


def test_token_file_contents_returns_every_document(spark, small_dir, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    start, expected = 0, []
    for document in sorted(
        read_table_rows(small_dir, "documents"), key=lambda document: document["doc_id"]
    ):
        ids = token_ids(document["text"], 0)
        expected.append((document["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(token_file_contents(spark, small_dir).collect()) == expected
