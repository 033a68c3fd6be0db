"""Score toxicity using ordinal regression with a cumulative logit link (McCullagh, 1980) on sparse text features.

    P(grade > k | text) = sigmoid(weights · features - threshold[k])

All ordered thresholds share one weight vector. Features are lowercased words with punctuation removed, plus their
three- to eight-character prefixes to match inflected forms. Feature values are log2(1 + term frequency). Weights are
sparse and non-negative: the model is a learned lexicon, so surrounding clean text cannot offset an insult.

Null and empty texts have no features and get the base rate. Each row is scored independently on its full text,
regardless of its id or other columns, and empty input gives no rows. A model fitted without labels always predicts
severity 0, and one fitted on a single grade always predicts that grade.
"""

from __future__ import annotations

import string
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.llm.corpus import doc_id, text_or_empty
from lesionlake.llm.examples import sample_labelled_texts
from lesionlake.llm.words import (
    TokenizedWords,
    to_list_array,
    to_code_points,
    extend_hashes,
    flatten_to_numpy,
    hash_strings,
    concat_string_bytes,
    lengths_to_offsets,
    configure_python_workers,
    split_batches,
    iter_text_slices,
)

_STEM_LENGTHS = range(3, 9)
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_PUNCTUATION = "«»‹›„“”‚‘’¡¿…–—"
_MAX_STEPS, _TOLERANCE = 500, 1e-3


@dataclass(frozen=True)
class SeverityTrainingConfig:
    """Training settings. Fitting uses up to `max_examples` labelled texts and all features that pass the z-test."""

    max_examples: int = 20_000
    min_z_score: float = (
        3.5  # Feature selection threshold for association with higher grades.
    )
    penalty: float = (
        1.0  # L1 regularisation strength, in log-likelihood per unit of weight.
    )


@dataclass(frozen=True)
class SeverityModel:
    features: np.ndarray  # Feature hashes.
    weights: np.ndarray
    grades: np.ndarray  # Ascending. Grades above 0 are toxic.
    thresholds: np.ndarray  # Ascending, one per pair of adjacent grades.

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix of shape (n_texts, n_grades)."""
        rows, columns, values = _ToxicityFeatures(texts).matrix(self.features)
        scores = np.bincount(rows, values * self.weights[columns], minlength=len(texts))
        return -np.diff(
            _sigmoid(scores[:, None] - _pad_thresholds(self.thresholds)), axis=1
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str,
    config: SeverityTrainingConfig = SeverityTrainingConfig(),
) -> SeverityModel:
    """Fit a model on the integer column `grade` of `labels`, where 0 is clean and higher values are more severe."""
    return _fit_ordinal_regression(
        _collect_training_set(docs, labels, grade, config), config.penalty
    )


def fit_severity_from_flags(
    docs: DataFrame,
    labels: DataFrame,
    flag_col: str = "toxic",
    config: SeverityTrainingConfig = SeverityTrainingConfig(),
) -> SeverityModel:
    """Fit a model with grades 0 (clean), 1 (mild) and 2 (severe) from binary labels.

    An initial binary model learns weights for the toxic features. Flagged texts that score above the median of all
    flagged texts are labelled severe. The model is then refitted on the three grades using the same toxic features.
    """
    examples = _collect_training_set(docs, labels, flag_col, config)
    binary_model = _fit_ordinal_regression(examples, config.penalty)
    is_flagged = examples.grades > 0
    weights = (
        pd.Series(binary_model.weights, binary_model.features)
        .reindex(examples.features, fill_value=0)
        .to_numpy()
    )
    scores = np.bincount(
        examples.rows, examples.values * weights[examples.columns], len(is_flagged)
    )
    grades = is_flagged * (
        1 + (scores > np.median(scores[is_flagged] if is_flagged.any() else 0))
    )
    entries = (
        array[weights[examples.columns] > 0]
        for array in (examples.rows, examples.columns, examples.values)
    )
    return _fit_ordinal_regression(
        _TrainingSet(*entries, grades, examples.features), config.penalty
    )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_severity`, the most likely `grade`, `toxic_probability` and `toxic` for each row.

    A text is toxic if the probability of a grade above 0 exceeds `max_probability`. Ties for the most likely grade
    resolve to the lowest.
    """
    scored_df = docs.select(
        doc_id(), _predict_severity(docs.sparkSession, model).alias("severity")
    ).select("doc_id", "severity.*")
    return scored_df.withColumn("toxic", F.col("toxic_probability") > max_probability)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Filter out the rows of `docs` that `score_toxicity` classifies as toxic."""
    return docs.where(
        _predict_severity(docs.sparkSession, model)["toxic_probability"]
        <= max_probability
    )


def _predict_severity(spark: SparkSession, model: SeverityModel) -> Column:
    configure_python_workers(spark)

    @F.arrow_udf("expected_severity DOUBLE, grade INT, toxic_probability DOUBLE")
    def severity(texts: pa.Array) -> pa.Array:
        probabilities = np.concatenate(
            [model.grade_probabilities(texts[rows]) for rows in iter_text_slices(texts)]
        )
        columns = {
            "expected_severity": probabilities @ model.grades,
            "grade": model.grades[probabilities.argmax(axis=1)].astype(np.int32),
            "toxic_probability": np.minimum(1, probabilities @ (model.grades > 0)),
        }
        return pa.record_batch(columns).to_struct_array()

    return severity(text_or_empty())


class _ToxicityFeatures:
    """Hashed word and prefix features for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        data, offsets = concat_string_bytes(texts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACES)),
        ]
        self._words = TokenizedWords.of(
            pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        )
        terms = pc.utf8_trim(
            pc.utf8_lower(self._words.vocabulary), _TYPOGRAPHIC_PUNCTUATION
        )
        code_points, lengths = to_code_points(terms)

        hashes = [hash_strings(terms)]
        codes = [np.arange(len(terms))]
        prefix_hashes = np.zeros(len(terms), np.uint64)
        active_codes = codes[0]
        term_offsets = lengths_to_offsets(lengths)
        for n_chars in range(1, _STEM_LENGTHS.stop):
            is_long_enough = lengths[active_codes] >= n_chars
            active_codes = active_codes[is_long_enough]
            prefix_hashes = extend_hashes(
                prefix_hashes[is_long_enough],
                code_points[term_offsets[active_codes] + n_chars - 1],
            )
            if n_chars in _STEM_LENGTHS:
                hashes.append(prefix_hashes)
                codes.append(active_codes)
        self.hashes = np.concatenate(hashes).view(np.int64)
        self._codes = np.concatenate(codes)

    def matrix(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse text-by-feature matrix in COO format as (rows, columns, values), sorted by row."""
        words = self._words
        columns = pd.Index(features).get_indexer(self.hashes)
        codes = self._codes[columns >= 0]
        columns = columns[columns >= 0]
        features_per_term = np.bincount(codes, minlength=len(words.vocabulary))
        matched_positions = np.flatnonzero(features_per_term[words.codes])
        word_columns = to_list_array(
            columns[np.argsort(codes)], features_per_term
        ).take(words.codes[matched_positions])
        rows = np.repeat(words.owners[matched_positions], word_columns.value_lengths())
        flat_indices, counts = np.unique(
            rows * len(features) + flatten_to_numpy(word_columns), return_counts=True
        )
        return *np.divmod(flat_indices, max(1, len(features))), np.log2(1 + counts)


@dataclass(frozen=True)
class _TrainingSet:
    """Sparse feature matrix in COO format, with a grade per row and a feature hash per column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    grades: np.ndarray
    features: np.ndarray


def _collect_training_set(
    docs: DataFrame, labels: DataFrame, column: str, config: SeverityTrainingConfig
) -> _TrainingSet:
    configure_python_workers(docs.sparkSession)
    sample = sample_labelled_texts(docs, labels, column, config.max_examples)
    features = _select_features(sample, config)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, columns, values = _ToxicityFeatures(batch["text"]).matrix(features)
            lengths = np.bincount(rows, minlength=len(batch))
            entries = {
                "columns": to_list_array(columns.astype(np.int32), lengths),
                "values": to_list_array(values, lengths),
            }
            yield pa.record_batch(
                {"draw": batch["draw"], "label": batch["label"], **entries}
            )

    encoded_df = sample.mapInArrow(
        extract_features,
        "draw BIGINT, label INT, columns ARRAY<INT>, values ARRAY<DOUBLE>",
    )
    _, grades, columns, values = encoded_df.toArrow().sort_by("draw").columns
    rows = pc.list_parent_indices(columns).to_numpy()
    return _TrainingSet(
        rows,
        flatten_to_numpy(columns),
        flatten_to_numpy(values),
        grades.to_numpy(),
        features,
    )


def _select_features(sample: DataFrame, config: SeverityTrainingConfig) -> np.ndarray:
    """Select features significantly associated with grades above the lowest, using a score test aggregated in Spark."""
    grade_counts = sorted(sample.groupBy("label").count().collect())
    if len(grade_counts) < 2:
        return np.empty(0, np.int64)
    min_grade = grade_counts[0][0]
    positive_rate = 1 - grade_counts[0][1] / sum(count for _, count in grade_counts)

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            batch_features = _ToxicityFeatures(batch["text"])
            features = pd.unique(batch_features.hashes)
            rows, columns, _ = batch_features.matrix(features)
            n_texts = np.bincount(columns, minlength=len(features))
            n_positive = np.bincount(
                columns[batch["label"].to_numpy()[rows] > min_grade],
                minlength=len(features),
            )
            yield pa.record_batch(
                {"feature": features, "n": n_texts, "n_raised": n_positive}
            )

    expected = F.col("n") * positive_rate
    selected_df = (
        sample.mapInArrow(
            count_doc_frequencies, "feature BIGINT, n BIGINT, n_raised BIGINT"
        )
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_raised").alias("n_raised"))
        .withColumn(
            "z",
            F.try_divide(
                F.col("n_raised") - expected, F.sqrt(expected * (1 - positive_rate))
            ),
        )
        .where((F.col("n") > 1) & (F.col("z") >= config.min_z_score))
    )
    return np.sort(selected_df.select("feature").toArrow()["feature"].to_numpy())


def _fit_ordinal_regression(examples: _TrainingSet, penalty: float) -> SeverityModel:
    """Minimise the penalised negative log-likelihood by projected gradient descent with Barzilai-Borwein step sizes.

    The parameter vector holds the weights, the first threshold, and the gaps between consecutive thresholds. The gaps
    are constrained to be positive.
    """
    grades, grade_indices = np.unique(examples.grades, return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            np.empty(0, np.int64),
            np.empty(0),
            grades if len(grades) else np.array([0]),
            np.empty(0),
        )

    n_weights = len(examples.features)
    grade_cdf = np.cumsum(np.bincount(grade_indices))[:-1] / len(grade_indices)
    params = np.concatenate(
        [np.zeros(n_weights), np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0)]
    )
    lower_bounds = np.concatenate(
        [np.zeros(n_weights), [-np.inf], np.full(len(grades) - 2, 1e-3)]
    )
    loss, gradient = _loss_and_gradient(examples, grade_indices, params, penalty)
    loss_history = [loss]
    step_size = 1 / len(grade_indices)
    for _ in range(_MAX_STEPS):
        if (
            np.abs(np.maximum(lower_bounds, params - gradient) - params).max()
            < _TOLERANCE
        ):
            break
        step = np.maximum(lower_bounds, params - step_size * gradient) - params
        loss, new_gradient = _loss_and_gradient(
            examples, grade_indices, params + step, penalty
        )
        if loss > max(loss_history[-10:]):
            step_size /= 4
            continue
        step_size = step @ step / max(step @ (new_gradient - gradient), 1e-12)
        params = params + step
        gradient = new_gradient
        loss_history = [*loss_history, loss]
    else:
        warnings.warn(
            f"the severity model has not converged in {_MAX_STEPS} steps",
            RuntimeWarning,
            stacklevel=2,
        )

    weights = params[:n_weights]
    thresholds = np.cumsum(params[n_weights:])
    return SeverityModel(
        examples.features[weights > 0], weights[weights > 0], grades, thresholds
    )


def _loss_and_gradient(
    examples: _TrainingSet,
    grade_indices: np.ndarray,
    params: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L1-penalised negative log-likelihood and its gradient."""
    weights, gaps = np.split(params, [len(examples.features)])
    scores = np.bincount(
        examples.rows, examples.values * weights[examples.columns], len(grade_indices)
    )
    lower, upper = _pad_thresholds(np.cumsum(gaps))[[grade_indices, grade_indices + 1]]
    gap_factor = -np.expm1(lower - upper)
    losses = (
        np.logaddexp(0, lower - scores)
        + np.logaddexp(0, scores - upper)
        - np.log(gap_factor)
    )

    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_term = 1 / gap_factor - 1
    weight_grad = np.bincount(
        examples.columns,
        examples.values * (prob_above - prob_below)[examples.rows],
        len(weights),
    )
    threshold_grad = (
        np.bincount(grade_indices, prob_below + gap_term)[1:]
        - np.bincount(grade_indices, prob_above + gap_term)[:-1]
    )
    gradient = np.concatenate(
        [weight_grad + penalty, np.cumsum(threshold_grad[::-1])[::-1]]
    )
    return losses.sum() + penalty * weights.sum(), gradient


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
