from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lesionlake.execution import create_local_dataframe
from lesionlake.llm.collocations import mine_collocations, score_phrases
from lesionlake.llm.queries import collocation_report
from lesionlake.llm.queries_sql import TOP_COLLOCATIONS
from lesionlake.llm.word_graph import build_word_graph
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_text_sql,
    documents,
    make_text,
)

TEXTS_SCHEMA = "text STRING, lang STRING"


def reference_ngram_counts(rows: list[tuple]) -> Counter:
    """Count n-grams, keyed by language and word tuple. The empty tuple holds the language's total word count."""
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            ngrams = (
                words[i : i + n]
                for i in range(len(words))
                for n in range(min(4, len(words) - i) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, tuple(ngram)) for ngram in ngrams
            )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, top_k: int
) -> list[tuple]:
    counts, ranked = reference_ngram_counts(rows), []
    for lang in sorted({lang for lang, _ in counts}):
        candidates = {
            ngram: freq
            for (ngram_lang, ngram), freq in counts.items()
            if ngram_lang == lang and len(ngram) > 1 and freq >= min_count
        }
        subsumed = {
            words[start:end]
            for words, freq in candidates.items()
            for start in range(len(words))
            for end in range(start + 2, len(words) + bool(start))
            if 100 * freq >= 80 * counts[lang, words[start:end]]
        }
        scored = []
        for words in candidates.keys() - subsumed:
            freq = candidates[words]
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            weakest_split = min(
                splits, key=lambda split: 2_000_000 * freq // sum(split)
            )
            scored.append(
                (
                    " ".join(words),
                    freq,
                    *weakest_split,
                    counts[lang, ()],
                    2_000_000 * freq // sum(weakest_split),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return ranked


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    parts = [
        "a ",
        "A\t",
        "a a ",
        "of the ",
        "É ",
        "é ",
        "\uffff ",
        "\U0001f600 ",
        "b\x00",
        ".",
        "\x0b",
    ]
    texts = [
        "".join(rng.choices(parts, k=60)) + f" of the {make_text(n, 3, 300)}"
        for n in range(400)
    ]
    rows = [
        (text, rng.choice(["en", "en", "two words", "", "und", None])) for text in texts
    ]
    rows += (
        [(make_text(1, 40), "en")] * 5
        + [("\uffff x, \U0001f600 y", "ties")] * 4
        + [("too rare", "small")]
    )
    return (
        rows
        + [(text, lang) for text in EDGE_CASE_TEXTS * 4 for lang in ("en", None)]
        + [(None, "no words")]
    )


@pytest.mark.parametrize(
    "plan", [{"probe_share": 0.0}, {"probe_share": 1.0, "bucket_text_bytes": 4000}]
)
def test_phrase_counts_match_reference_for_any_edge_partitioning(spark, rows, plan):
    actual = (
        build_word_graph(documents(spark, rows, TEXTS_SCHEMA), 4, **plan)
        .phrase_counts()
        .collect()
    )
    counts = reference_ngram_counts(rows).items()
    assert sorted(actual) == sorted(
        (lang, " ".join(ngram), len(ngram), n)
        for (lang, ngram), n in counts
        if n >= 4 or not ngram
    )


@pytest.mark.parametrize("top", [3, 10_000])
def test_ranking_matches_brute_force(spark, rows, top):
    result_df = mine_collocations(
        documents(spark, rows, TEXTS_SCHEMA), min_count=4, top=top
    )
    assert sorted(result_df.collect()) == reference_collocations(rows, 4, top)


def test_non_branching_paths_are_compacted_up_to_branch_nodes(spark):
    passage = " ".join(f"w{n}" for n in range(21))
    texts = [
        passage,
        "a b c d e f x",
        "a b c d e f y",
        "p q r s t u",
        "o o o o o o o",
    ] * 2
    texts += ["q r s", "once and no more"]
    paths = build_word_graph(
        documents(spark, [(text, "en") for text in texts], TEXTS_SCHEMA), 2
    ).paths.collect()
    expected = {
        passage: 2,
        "a b c d e f": 4,
        "d e f x": 2,
        "d e f y": 2,
        "p q r s": 2,
        "q r s t u": 2,
        "o o o o": 8,
    }
    assert sorted((" ".join(path.words), path.n) for path in paths) == sorted(
        expected.items()
    )


def test_long_text_is_counted_without_truncation(spark):
    rows = [
        (f"{'la ' * 1_500_000}{make_text(0, 30_000, 10**6)}{', last words' * 30}", "en")
    ]
    assert sorted(
        mine_collocations(documents(spark, rows, TEXTS_SCHEMA)).collect()
    ) == [
        ("en", 1, "last words", 30, 30, 30, 1_530_060, 1_000_000),
        ("en", 2, "la la la la", 1_499_997, 1_500_000, 1_499_998, 1_530_060, 999_998),
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**63 - 5
    counts = [
        ("en", "x y", 2, phrase_count),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
    ]
    scored_df = score_phrases(
        create_local_dataframe(
            spark, counts, "lang STRING, phrase STRING, n_words INT, n BIGINT"
        )
    )
    assert scored_df.collect() == [
        (
            "en",
            "x y",
            phrase_count,
            left_count,
            right_count,
            2_000_000 * phrase_count // (left_count + right_count),
        )
    ]


def test_collocation_report_matches_sql(spark, small_dir):
    assert_matches_text_sql(
        collocation_report(spark, small_dir), TOP_COLLOCATIONS, small_dir
    )
