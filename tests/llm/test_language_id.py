"""Tests for language identification. The small corpora defined here use synthetic languages."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lesionlake.llm.language_id import (
    LanguageModels,
    fit_language_models,
    identify_languages,
)
from lesionlake.llm.lattice import LONG_BYTES, ChainedLattice, Lattice, PieceVocabulary
from lesionlake.llm.queries import language_report
from tests.llm.texts import (
    documents,
    sorted_rows,
    make_text,
    with_edge_case_rows,
    write_tables,
)
from tests.tables import index_by_key, read_table_rows

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
VOCABULARY = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b" a",
    b"aa",
    b"bbbb",
    "é".encode(),
]
PIECES = PieceVocabulary(VOCABULARY)
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 20).T


def segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(VOCABULARY):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


def expected_piece_counts(texts: list[bytes], probabilities: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(VOCABULARY))
    for text in texts:
        path_probs = [
            (path, probabilities[path].prod()) for path in segmentations(text)
        ]
        for path, prob in path_probs:
            np.add.at(counts, path, prob / sum(prob for _, prob in path_probs))
    return counts


def make_foreign_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["sch", "ä", "ung", "ber", "ck"], k=3))
        for _ in range(n_words)
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("aAbb é,", max_size=8), min_size=1, max_size=4))
def test_likelihood_sums_over_all_segmentations(texts):
    models = LanguageModels(
        PIECES, list(map(str, range(20))), np.zeros(20), np.log(PROBABILITIES)
    )
    expected = [
        sum(
            PROBABILITIES[path].prod(axis=0)
            for path in segmentations(f" {t.lower()}".encode())
        )
        for t in texts
    ]
    assert models.log_likelihoods(pa.array(texts)) == pytest.approx(np.log(expected))


def test_long_unsplittable_run_does_not_underflow():
    p_a, p_aa = PROBABILITIES[[VOCABULARY.index(b"a"), VOCABULARY.index(b"aa")], 0]
    actual = Lattice(PIECES, pa.array([b"a" * 5000, b"a" * 5001])).log_likelihoods(
        np.log(PROBABILITIES[:, 0])
    )
    assert actual[1] - actual[0] == pytest.approx(
        math.log((p_a + math.sqrt(p_a**2 + 4 * p_aa)) / 2)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.text("aabb é\0", min_size=1, max_size=10), st.integers(1, 6), st.integers(1, 40)
)
def test_chained_lattice_likelihoods_and_counts_match_brute_force(
    text, window_bytes, max_bytes
):
    lattice = ChainedLattice(PIECES, text.encode(), window_bytes, max_bytes)
    log_probs = np.log(PROBABILITIES)
    likelihoods = sum(
        PROBABILITIES[path].prod(axis=0) for path in segmentations(text.encode())
    )
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log([likelihoods]))
    counts = expected_piece_counts([text.encode()] * 3, PROBABILITIES[:, 0])
    assert lattice.expected_counts(log_probs[:, 0], np.array([3])) == pytest.approx(
        counts
    )


def test_fitting_and_scoring_with_long_runs_match_single_lattice(spark):
    run = "".join(random.Random(0).choices("ab", k=2 * LONG_BYTES))
    texts = [run, "ab é", f"ba {run}, é {'b' * (LONG_BYTES + 1)} {'a' * 3000}"]
    lattice = Lattice(PIECES, pa.array([f" {text}".encode() for text in texts]))
    models = fit_language_models(
        documents(spark, [(1, text, "x") for text in texts], LABELLED_SCHEMA),
        PIECES,
        iterations=1,
    )
    counts = lattice.expected_counts(
        np.full(PIECES.size, -np.log(PIECES.size)), np.ones(3)
    )
    assert np.exp(models.log_probabilities[:, 0]) == pytest.approx(
        0.99 * counts / counts.sum() + 0.01 / PIECES.size, 1e-4
    )
    assert models.log_likelihoods(pa.array(texts)) == pytest.approx(
        lattice.log_likelihoods(models.log_probabilities)
    )


def test_scoring_megabyte_run_uses_bounded_memory():
    models = LanguageModels(
        PIECES, ["x", "y"], np.zeros(2), np.log(PROBABILITIES[:, :2])
    )
    p_a, p_aa = PROBABILITIES[[VOCABULARY.index(b"a"), VOCABULARY.index(b"aa")], :2]
    tracemalloc.start()
    try:
        actual = models.log_likelihoods(pa.array(["a" * 10**6]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert actual[0] / 10**6 == pytest.approx(
        np.log((p_a + np.sqrt(p_a**2 + 4 * p_aa)) / 2), rel=1e-4
    )
    assert peak_bytes < 40 * 2**20


def test_fitting_matches_reference_expectation_maximisation(spark):
    texts_by_lang = {"x": ["abab a", "aba é", "aaab"], "y": ["bbbbb ba", "é,b"]}
    rows = [
        (None, text, lang) for lang, texts in texts_by_lang.items() for text in texts
    ]
    rows += [rows[0], (1, None, "x"), (2, "12 ?", "z"), (3, "unlabelled", None)]
    models = fit_language_models(
        documents(spark, rows, LABELLED_SCHEMA), PIECES, iterations=3, smoothing=0.1
    )
    assert models.languages == ["x", "y"] and np.exp(
        models.log_priors
    ) == pytest.approx([4 / 6, 2 / 6])
    for log_probs, texts in zip(models.log_probabilities.T, texts_by_lang.values()):
        probabilities = np.full(len(VOCABULARY), 1 / len(VOCABULARY))
        for _ in range(3):
            counts = expected_piece_counts(
                [f" {text}".encode() for text in texts], probabilities
            )
            probabilities = 0.9 * counts / counts.sum() + 0.1 / len(VOCABULARY)
        assert np.exp(log_probs) == pytest.approx(probabilities, rel=1e-4)


def test_sample_is_capped_per_language_and_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [*((0, letter, "x") for letter in "cdefghijklmnop"), (0, "q", "rare")],
        LABELLED_SCHEMA,
    )
    baseline, repartitioned = (
        fit_language_models(df, PIECES, 3, iterations=1)
        for df in (docs, docs.repartition(7))
    )
    assert baseline.log_probabilities == pytest.approx(repartitioned.log_probabilities)
    n_letters = (baseline.log_probabilities[ord("c") :] > -3).sum(axis=0)
    assert dict(zip(baseline.languages, n_letters)) == {"rare": 1, "x": 3}


def test_identify_languages_handles_edge_cases_long_texts_and_ties(spark):
    examples = [
        (n, make_text(n, 50), lang) for n in range(20) for lang in ("ko", "twin")
    ]
    examples += [(n, make_foreign_text(n, 50), "sch") for n in range(20)]
    models = fit_language_models(documents(spark, examples, LABELLED_SCHEMA))
    mixed_text = f"{make_text(1, 20_000)} {make_foreign_text(1, 200_000)}"
    expected = {
        make_text(99, 9).upper(): ("ko", 0.5),
        make_foreign_text(99, 9): ("sch", 1.0),
        mixed_text: ("sch", 1.0),
    }
    expected |= dict.fromkeys(
        [None, "", "12 ?! \U0001f600 ²", " \t\r\n\x0b\x0c"], ("und", 0.0)
    )
    rows = with_edge_case_rows(list(expected))
    actual = identify_languages(documents(spark, rows), models).collect()
    assert sorted_rows(row[:1] for row in actual) == sorted_rows(
        row[:1] for row in rows
    )
    predictions = {(doc_id, lang, round(score, 6)) for doc_id, lang, score in actual}
    assert {
        (doc_id, *expected[text]) for doc_id, text in rows if text in expected
    } <= predictions
    assert all(0 <= row.score <= 1 for row in actual)
    assert sum(row.lang_pred == "und" for row in actual) == sum(
        not any(map(str.isalpha, t or "")) for _, t in rows
    )


def test_language_is_undetermined_without_labelled_data(spark):
    docs = documents(spark, [(1, "some text", None)], LABELLED_SCHEMA)
    assert identify_languages(docs, fit_language_models(docs, PIECES)).collect() == [
        (1, "und", 0.0)
    ]


def test_language_report_excludes_held_out_documents_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(40)]
    texts = [
        (make_foreign_text(n, 9), "sch") if held_out else (make_text(n, 9), "ko")
        for n, held_out in enumerate(held_out_mask)
    ]
    rows = [(n, *labelled, None, 0) for n, labelled in enumerate(texts)]
    actual = language_report(
        spark, write_tables(spark, tmp_path, documents=rows)
    ).collect()
    assert sorted(actual) == [
        (n, held_out, "ko", 1.0) for n, held_out in enumerate(held_out_mask)
    ]


def test_held_out_accuracy(spark, medium_dir):
    report = index_by_key(
        language_report(spark, medium_dir).filter("held_out"), "doc_id"
    )
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    assert (
        np.mean([row["lang_pred"] == labels[doc_id] for doc_id, row in report.items()])
        > 0.98
    )


@pytest.mark.parametrize("languages", [["zz", "aa", "mm"], []])
def test_save_and_load_preserve_predictions(spark, tmp_path, languages):
    n = len(languages)
    models = LanguageModels(
        PIECES,
        languages,
        np.log([0.5, 0.3, 0.2][:n]),
        np.log(PROBABILITIES[:, :n], dtype="f4"),
    )
    models.save(spark, str(tmp_path))
    loaded = LanguageModels.load(spark, str(tmp_path))
    assert (
        loaded.languages == languages
        and loaded.pieces.spellings.to_pylist() == VOCABULARY
    )
    docs = documents(
        spark, with_edge_case_rows(["abab aba", "bbbb é", make_text(1, 30)])
    )
    before, after = (
        sorted_rows(identify_languages(docs, model).collect())
        for model in (models, loaded)
    )
    assert after == before
    with pytest.raises(Exception, match="already exists"):
        models.save(spark, str(tmp_path))
