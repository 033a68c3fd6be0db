"""Tests for the toxicity and quality classifiers. Made-up words stand in for insults."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lesionlake.execution import create_local_dataframe
from lesionlake.llm import quality_classifier, toxicity
from lesionlake.llm.corpus import read_table
from lesionlake.llm.examples import sample_labelled_texts
from lesionlake.llm.quality_classifier import (
    QualityTrainingConfig,
    fit_quality_model,
    score_quality,
)
from lesionlake.llm.queries import quality_scores
from lesionlake.llm.toxicity import (
    drop_toxic,
    fit_severity_model,
    fit_severity_from_flags,
    score_toxicity,
)
from tests.llm.texts import (
    assert_columns_preserved,
    documents,
    sorted_rows,
    make_text,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id BIGINT, grade INT"
INSULTS = {
    0: [""],
    1: ["blarg", "fnord"],
    2: ["grumbix", "snarfle"],
    3: ["vexwort", "quagmir"],
}


def make_graded_text(seed: int) -> str:
    return f"{make_text(seed, 15, 300)} {random.Random(seed).choice(INSULTS[seed % 4])} {make_text(-seed, 15, 300)}"


@pytest.fixture(scope="module")
def severity_model(spark):
    labels = create_local_dataframe(
        spark,
        [*((n, n % 4) for n in range(800)), (None, 3), (0, None), (9999, 1)],
        LABELS_SCHEMA,
    )
    return fit_severity_model(
        documents(spark, [(n, make_graded_text(n)) for n in range(800)]),
        labels,
        "grade",
    )


def test_ordinal_model_learns_four_grades(spark, severity_model):
    assert (
        severity_model.grades.tolist() == [0, 1, 2, 3]
        and (np.diff(severity_model.thresholds) > 0).all()
    )
    held_out = documents(spark, [(n, make_graded_text(n)) for n in range(800, 1000)])
    for row in score_toxicity(held_out, severity_model).collect():
        assert row.grade == row.doc_id % 4 == round(
            row.expected_severity
        ) and row.toxic == (row.grade > 0)


def test_drops_toxic_rows_of_any_length_and_keeps_edge_cases(spark, severity_model):
    toxic_texts = ["you,«VEXWORT»!", make_text(1, 300_000) + " snarfle"]
    rows = with_edge_case_rows([*toxic_texts, make_text(2, 300_000)])
    docs = documents(spark, rows)
    filtered_df = drop_toxic(docs, severity_model)
    assert sorted_rows(filtered_df.select("doc_id", "text").collect()) == sorted_rows(
        r for r in rows if r[1] not in toxic_texts
    )
    assert_columns_preserved(filtered_df, docs)


def test_learns_rare_insults_alongside_frequent_ones(spark):
    insults = [
        "".join(random.Random(n).choices("bcdefghjqwxy", k=10)) for n in range(600)
    ]
    flagged = insults[:500] * 8 + insults[500:] * 6
    texts = [*flagged, *[""] * 10_000]
    docs = documents(
        spark, [(n, f"{make_text(n, 6, 30)} {text}") for n, text in enumerate(texts)]
    )
    labels = create_local_dataframe(
        spark, [(n, int(bool(text))) for n, text in enumerate(texts)], LABELS_SCHEMA
    )
    model = fit_severity_from_flags(docs, labels, "grade")
    held_out = documents(
        spark,
        [
            (n, f"{make_text(-n, 7, 30)} {text}")
            for n, text in enumerate([*insults, ""])
        ],
    )
    assert [row.doc_id for row in drop_toxic(held_out, model).collect()] == [
        len(insults)
    ]


def test_ordinal_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 3, (30, 4))
    levels = np.arange(30) % 4
    params = rng.random(7) + 0.2

    def loss(theta: np.ndarray) -> float:
        thresholds = np.array([-np.inf, *np.cumsum(theta[4:]), np.inf])
        cumulative_probs = 1 / (
            1 + np.exp((features @ theta[:4])[:, None] - thresholds)
        )
        return (
            -np.log(np.diff(cumulative_probs)[np.arange(30), levels]).sum()
            + 0.5 * theta[:4].sum()
        )

    examples = toxicity._TrainingSet(
        *np.nonzero(features), features[features > 0], levels, np.arange(4)
    )
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(7)
    ]
    actual_loss, gradient = toxicity._loss_and_gradient(examples, levels, params, 0.5)
    assert actual_loss == pytest.approx(loss(params)) and gradient == pytest.approx(
        numerical_gradient
    )


def test_severity_matches_ordinal_formula_on_word_and_stem_counts(spark):
    weights = {"blarg": 0.7, "bla*": 0.2, "blar*": 0.5, "blarg*": 1.1}
    hashes = toxicity._ToxicityFeatures(pa.array(["blarg"])).hashes
    grades = np.array([0, 1, 3])
    thresholds = np.array([1.0, 2.5])
    model = toxicity.SeverityModel(
        hashes, np.array(list(weights.values())), grades, thresholds
    )
    rng = random.Random(0)
    words = ["blarg", "Blarg!", "blargs", "blare", "(bla)", "bl", "other"]
    texts = [" ".join(rng.choices(words, k=n % 9)) for n in range(100)]
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        terms = [term.strip("()!") for term in texts[row.doc_id].lower().split()]
        counts = Counter(
            [
                *terms,
                *(f"{term[:n]}*" for term in terms for n in range(3, len(term) + 1)),
            ]
        )
        score = sum(
            weight * np.log2(1 + counts[feature]) for feature, weight in weights.items()
        )
        tail_probs = 1 / (1 + np.exp(thresholds - score))
        grade_probs = np.array(
            [1 - tail_probs[0], tail_probs[0] - tail_probs[1], tail_probs[1]]
        )
        assert row[1:4] == pytest.approx(
            (grade_probs @ grades, grades[grade_probs.argmax()], tail_probs[0])
        )


def test_tie_resolves_to_lowest_grade_and_is_not_toxic(spark):
    tied_model = toxicity.SeverityModel(
        np.empty(0, np.int64), np.empty(0), np.array([0, 2]), np.array([0.0])
    )
    assert score_toxicity(documents(spark, [(1, "any")]), tied_model).collect() == [
        (1, 1.0, 0, 0.5, False)
    ]


def test_fit_warns_when_not_converged(monkeypatch):
    monkeypatch.setattr(toxicity, "_MAX_STEPS", 1)
    examples = toxicity._TrainingSet(
        np.arange(9),
        np.zeros(9, int),
        np.ones(9),
        1 * (np.arange(20) < 9),
        np.arange(1),
    )
    with pytest.warns(RuntimeWarning, match="not converged"):
        toxicity._fit_ordinal_regression(examples, 1.0)


def test_subword_bags_and_means_match_reference():
    def count_subwords(text: str) -> Counter:
        words = text.split()
        char_ngrams = [
            f" {word} "[i : i + n]
            for word in words
            for n in (2, 3, 4)
            for i in range(len(word) + 3 - n)
        ]
        bigrams = [
            "doubled" if left == right else (left, right)
            for left, right in pairwise(words)
        ]
        return Counter(
            [*((word,) for word in words), *char_ngrams, *bigrams, "end mark"]
        )

    texts = ["a naïve naïve text", "text a a\nnew", "", "banana"]
    counts = [count_subwords(text) for text in texts]
    features = quality_classifier._SubwordFeatures(pa.array(texts))
    bags = np.zeros((len(texts), quality_classifier.N_BUCKETS))
    for bag, buckets, frequencies in zip(bags, *features.bags()):
        bag[buckets.as_py()] = frequencies.as_py()
    # Hashing only reindexes the features, so dot products between bags are preserved.
    dot_products = [
        [sum(a[key] * b[key] for key in a) / a.total() / b.total() for b in counts]
        for a in counts
    ]
    assert bags @ bags.T == pytest.approx(np.array(dot_products))
    values = np.random.default_rng(0).random(quality_classifier.N_BUCKETS)
    assert features.mean(values) == pytest.approx(bags @ values)


def test_sgd_steps_follow_numerical_gradient():
    def loss(params: np.ndarray) -> float:
        logits = (
            np.array([0.25, 0.75]) @ params[:6].reshape(2, 3) @ params[6:].reshape(3, 2)
        )
        return np.logaddexp(*logits) - logits[1]

    def fit_params(bags: pa.Table) -> np.ndarray:
        model = quality_classifier._train_sgd(
            bags,
            QualityTrainingConfig(
                dimensions=3, epochs=3, vector_rate=2.0, output_rate=0.5
            ),
        )
        return np.append(model.vectors[[5, 9]], model.output).astype(float)

    bags = pa.table(
        {"draw": [1], "label": [1], "buckets": [[5, 9]], "shares": [[0.25, 0.75]]}
    )
    params = fit_params(bags[:0])
    for lr_scale in (1, 2 / 3, 1 / 3):
        numerical_gradient = [
            (loss(params + step) - loss(params - step)) / 2e-6
            for step in 1e-6 * np.eye(12)
        ]
        params -= lr_scale * np.repeat([2.0, 0.5], 6) * numerical_gradient
    assert fit_params(bags) == pytest.approx(params, abs=1e-5)


def test_detects_held_out_toxic_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    labels = read_table(spark, medium_dir, "labels")
    model = fit_severity_from_flags(docs, labels.filter("doc_id % 4 != 0"))
    assert model.grades.tolist() == [0, 1, 2]
    held_out = labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS y")
    predictions_df = score_toxicity(docs, model).join(held_out, "doc_id")
    flag_rate_by_label = dict(
        predictions_df.groupBy("y").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    # About 5% of the documents labelled toxic are junk with no toxic words left.
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.005


@pytest.mark.parametrize("labels, severity", [([], 0), ([(0, 2), (1, 2)], 2)])
def test_severity_is_constant_with_fewer_than_two_grades(spark, labels, severity):
    docs = documents(spark, with_edge_case_rows(["some words"]))
    scores = score_toxicity(
        docs,
        fit_severity_model(
            docs, create_local_dataframe(spark, labels, LABELS_SCHEMA), "grade"
        ),
    )
    assert {row.expected_severity for row in scores.collect()} == {severity}


def test_sample_respects_limit_and_deduplicates_texts(spark):
    docs = documents(
        spark, [*((0, f"text {n}") for n in range(50)), (1, "copy"), (2, "copy")]
    )
    labels = create_local_dataframe(
        spark, [(0, 0), (1, 0), (2, 1), (2, 0)], LABELS_SCHEMA
    )
    assert sample_labelled_texts(docs, labels, "grade", 10).count() == 10
    assert sample_labelled_texts(docs, labels, "grade", 99).filter(
        "text = 'copy'"
    ).select("label").collect() == [(1,)]


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(20)])
    labels = create_local_dataframe(
        spark, [(n, n % 2) for n in range(5000)], LABELS_SCHEMA
    )
    assert sample_labelled_texts(docs, labels, "grade", 20).count() == 20


def test_quality_model_generalizes_to_unseen_words_via_subwords(spark):
    def make_quality_text(seed: int) -> str:
        return make_text(seed, 30, 10**6).replace(" ", " " if seed % 2 else "xq ")

    docs = documents(spark, [(n, make_quality_text(n)) for n in range(200)])
    labels = create_local_dataframe(
        spark, [*((n, n % 2) for n in range(200)), (None, 1), (0, None)], LABELS_SCHEMA
    )
    rows = with_edge_case_rows(
        [*map(make_quality_text, range(200, 240)), make_text(1, 300_000)]
    )
    scores = score_quality(
        documents(spark, rows), fit_quality_model(docs, labels, "grade")
    ).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        round(score) == doc_id % 2 for doc_id, score in scores if doc_id in range(2, 40)
    )
    assert (
        dict(scores)[40] > 0.5
        and dict(scores)[41] == dict(scores)[42] == dict(scores)[43]
    )

    for untrained in (
        fit_quality_model(docs, labels.limit(0), "grade"),
        fit_quality_model(docs, labels, "grade", QualityTrainingConfig(9, 0)),
    ):
        assert {score for _, score in score_quality(docs, untrained).collect()} == {0.5}


def test_quality_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, small_dir, tmp_path
):
    scores = quality_scores(spark, small_dir)
    labels = read_table(spark, small_dir, "labels")
    predictions = scores.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean([row.predicted == row.quality for row in predictions if row.held_out])
        > 0.96
    )

    flipped_labels = labels.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, small_dir, "documents").drop("lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores.collect()
    )
