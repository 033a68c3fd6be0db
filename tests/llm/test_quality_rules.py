from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lesionlake.llm.corpus import read_table
from lesionlake.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    fit_references,
    jensen_shannon_distance,
)
from lesionlake.llm.queries import quality_rule_report
from tests.llm.texts import (
    documents,
    sorted_rows,
    make_text,
    with_edge_case_rows,
    split_words,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
STOP_WORDS = {"en": ["the", "of", "and"], "de": ["der", "und", "die"]}


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def make_sentence(seed: int, lang: str, n_pairs: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(STOP_WORDS[lang])} {word}"
        for word in make_text(seed, n_pairs).split()
    )


def test_counts_match_brute_force_and_only_base_rules_apply_without_references(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "b#\n"][: 2 + n % 3], k=n))
        for n in range(1, 200)
    ]
    rows = with_edge_case_rows([*texts, make_text(1, 200_000, 6)])
    scored = apply_quality_rules(
        documents(spark, [(*row, None) for row in rows], SCHEMA), {}
    ).collect()
    assert sorted_rows(row[:7] for row in scored) == sorted_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert all(
        row.kept != row.base_failed and row.word_distance is None for row in scored
    )


def test_references_distances_and_filtering_match_naive_implementation(spark):
    def count_char_classes(text: str) -> np.ndarray:
        return np.array(
            [
                sum(map(predicate, text))
                for predicate in (str.islower, str.isupper, str.isdigit, str.isspace)
            ]
        )

    def count_words(words: list[str]) -> np.ndarray:
        return np.array(
            [
                *map(words.count, common_words),
                sum(word not in common_words for word in words),
            ]
        )

    def js_distance(*histograms: np.ndarray) -> float:
        distributions = [histogram / histogram.sum() for histogram in histograms]
        pairs = [
            pair
            for distribution in distributions
            for pair in zip(distribution, sum(distributions) / 2)
        ]
        return math.sqrt(
            sum(prob * math.log2(prob / mean) for prob, mean in pairs if prob) / 2
        )

    texts = [make_sentence(n, "en") for n in range(60)]
    texts += [
        f"{make_sentence(n, 'en', 60 - n)} {make_sentence(n, 'de', n)}"
        for n in range(1, 40, 2)
    ]
    texts += [
        f"{make_sentence(n, 'en', 60 - n)} 7 {make_sentence(-n, 'en', n).upper()}"
        for n in range(1, 20)
    ]
    doc_frequencies = Counter(word for text in texts for word in set(text.split()))
    common_words = sorted(
        doc_frequencies, key=lambda word: (-doc_frequencies[word], word)
    )[:16]
    word_ref = count_words(" ".join(texts).split())
    char_ref = np.median(
        [np.rint(1000 * count_char_classes(text) / len(text)) for text in texts], axis=0
    )

    docs = documents(
        spark,
        [(n, text, lang) for n, text in enumerate(texts) for lang in ("twin", "en")],
        SCHEMA,
    )
    unlabelled = documents(
        spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA
    )
    scored = sorted(apply_quality_rules(unlabelled, fit_references(docs)).collect())
    for row, text in zip(scored, texts, strict=True):
        char_dist = js_distance(count_char_classes(text), char_ref)
        word_dist = js_distance(count_words(text.split()), word_ref)
        assert (row.char_distance, row.word_distance) == pytest.approx(
            (char_dist, word_dist)
        )
        noise = [
            n_bins / (4 * math.log(2) * n)
            for n_bins, n in ((9, row.word_chars), (16, row.n_words))
        ]
        assert row.kept == (
            char_dist**2 <= 0.18**2 + noise[0] and word_dist**2 <= 0.14**2 + noise[1]
        )
    assert {(row.reference_lang, row.kept) for row in scored} == {
        ("en", True),
        ("en", False),
    }


def test_rejects_texts_that_diverge_from_language_reference(spark):
    cases = [
        (make_sentence(1, "en").upper(), "en", False),
        (make_sentence(2, "en").replace(" ", " ## "), "en", False),
        (make_text(3, 120), "en", False),
        (make_sentence(4, "de"), "en", False),
        (make_text(5, 30, 999), "en", True),
        (make_sentence(6, "de"), None, True),
        (make_sentence(7, "de"), "rare", True),
        (None, "en", False),
        *(
            (make_sentence(n, lang), lang, True)
            for n in range(10, 60)
            for lang in STOP_WORDS
        ),
    ]
    docs = documents(
        spark, [(n, text, lang) for n, (text, lang, _) in enumerate(cases)], SCHEMA
    )
    references = fit_references(docs, QualityRules(n_common_words=3))
    assert {
        lang: set(reference.common_words) for lang, reference in references.items()
    } == {lang: set(words) for lang, words in STOP_WORDS.items()}
    assert references["de"].word_shares[-1] == pytest.approx(0.5)
    scored = sorted(apply_quality_rules(docs, references).collect())
    assert [row.kept for row in scored] == [should_keep for _, _, should_keep in cases]
    assert scored[5].reference_lang == scored[6].reference_lang == "de"


def test_fit_references_covers_all_languages_or_raises_above_limit(spark):
    docs = documents(
        spark, [(n, make_text(n, 30), f"lang{n}") for n in range(700)], SCHEMA
    )
    assert len(fit_references(docs, QualityRules(min_documents=1))) == 700
    with pytest.raises(ValueError, match="at most 699 rows"):
        fit_references(docs, QualityRules(min_documents=1, max_languages=699))


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_quality_rule_report_agrees_with_labels(spark, small_dir):
    scored = quality_rule_report(spark, small_dir).join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        scored.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
