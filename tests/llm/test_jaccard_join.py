from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from lesionlake.execution import create_local_dataframe
from lesionlake.llm import jaccard_join
from lesionlake.llm.components import connected_components
from lesionlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from lesionlake.llm.queries import near_duplicate_report
from lesionlake.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from lesionlake.llm.shingles import find_shared_shingles
from lesionlake.operators import joins
from tests.llm.texts import (
    assert_columns_preserved,
    documents,
    sorted_rows,
    make_text,
    with_edge_case_rows,
    split_words,
)
from tests.tables import assert_same_rows, collect_rows


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    )


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, percent: int = 80
) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_groups(rows) -> list[tuple]:
    sets = [shingle_set(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(sets[left], sets[right]):
            merged = groups[left] | groups[right]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, len(sets[i]), component_ids[i], len(groups[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicates(seed: int, n_texts: int) -> list[str]:
    """Generate texts by lightly editing earlier ones, so many pairs fall near the Jaccard threshold."""
    rng = random.Random(seed)
    texts = [
        make_text(seed + n_words, n_words, 40).split()
        for n_words in (6, 12, 30, 60, 90, 140)
    ]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = make_text(
                rng.random(), rng.randrange(3), 40
            ).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_groups_match_brute_force_on_borderline_and_edge_case_rows(spark):
    long_text = make_text(1, 200_000)
    rows = with_edge_case_rows(
        [*make_near_duplicates(3, 250), long_text, "new start " + long_text]
    )
    actual = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(bucket_text_bytes=400_000)
    ).collect()
    assert sorted_rows(row[:4] for row in actual) == sorted_rows(
        brute_force_groups(rows)
    )
    assert sum(row.component_size for row in actual if row.kept) == len(rows)
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


@pytest.mark.parametrize(
    "width, percent, max_matches", [(5, 80, 6), (5, 80, 1), (2, 55, 20)]
)
def test_similar_pairs_of_distinct_sets_are_returned_once(
    spark, width, percent, max_matches
):
    texts = make_near_duplicates(width + max_matches, 200)
    sets = [shingle_set(text, width) for text in texts]
    canonical_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    pairs, members = find_similar_pairs(
        documents(spark, enumerate(texts)),
        SimilarityConfig(width, percent, max_matches, 9000),
    )
    assert sorted(members.collect()) == list(enumerate(canonical_ids))
    assert sorted((*sorted(pair[:2]), *pair[2:]) for pair in pairs.collect()) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(canonical_ids)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]


def test_shingle_frequencies_count_all_documents(spark):
    texts = make_near_duplicates(9, 60)
    counts = Counter(shingle for text in texts for shingle in shingle_set(text))
    for row in find_shared_shingles(
        documents(spark, enumerate(texts)), 5, 2000
    ).collect():
        assert row.frequencies == sorted(
            n for s in shingle_set(texts[row.key.doc_id]) if (n := counts[s]) > 1
        )


def test_prefix_extends_until_next_shingle_is_frequent(spark):
    rows = [
        ([2] * 100, [0] * 100, 100, 20),
        ([2] * 23 + [5000] * 77, [0] * 100, 100, 20),
        ([2], [0], 1, 0),
    ]
    sets = create_local_dataframe(
        spark,
        rows,
        "frequencies ARRAY<BIGINT>, shingles ARRAY<BIGINT>, n_shingles BIGINT, spare INT",
    )
    assert sets.select(jaccard_join._optimal_match_count(6)).collect() == [
        (6,),
        (3,),
        (1,),
    ]


def test_candidate_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    words = make_text(4, 150).split()
    original_verify = jaccard_join._verify
    candidate_counts = []
    texts = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(1500)
    ]

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    groups = group_near_duplicates(documents(spark, enumerate(texts)))
    assert groups.groupBy("component_id").count().collect() == [(0, 1500)]
    assert sum(candidate_counts) < 40 * len(texts)


def test_pairs_for_skewed_shingle_are_spread_across_partitions(spark):
    index_exprs = (
        "7L AS shingle",
        "id AS node",
        "id AS component",
        "10L AS n_shingles",
        "12L AS reach",
    )
    matches = jaccard_join._match_across_components(
        spark.range(0, 2000, 1, 1).selectExpr(*index_exprs)
    )
    partition_sizes = [
        n for _, n in matches.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 1999 // 2 and max(
        partition_sizes
    ) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    borderline = make_text(1, 12)
    dissimilar = make_text(2, 11)
    repeated = make_text(3, 30)
    expected = [
        (1, borderline + " a b"),
        (3, dissimilar),
        (4, dissimilar + " a b"),
        (5, repeated),
        (2, "own"),
        (7, None),
        (7, None),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (2, borderline.upper()),
            (5, repeated),
            (6, repeated),
            (None, repeated),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert sorted_rows(deduplicated.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )
    assert_columns_preserved(deduplicated, docs)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (999, 100),
        (500, 500),
    ]
    components = connected_components(
        create_local_dataframe(spark, edges, "a BIGINT, b BIGINT")
    )
    assert sorted(
        components.groupBy("parent")
        .agg(F.count("*"), F.count_distinct("node"))
        .collect()
    ) == [
        (0, 59, 59),
        (100, 200, 200),
    ]


def test_near_duplicate_report_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATE_GROUPS).df().to_dict("records")
    assert_same_rows(collect_rows(near_duplicate_report(spark, small_dir)), expected)
