"""Text quality classifier based on supervised subword embeddings (following Joulin et al., 2017).

Each text is represented as a bag of hashed features: unnormalised words, their character n-grams, word bigrams, and
an end-of-text marker. Each hash bucket has a learned embedding. These are mean-pooled per text and passed through a
softmax layer to get class probabilities. Spark samples the training data and builds the feature bags, stochastic
gradient descent (SGD) trains the embeddings, and scoring takes a single pass with no shuffle.

A null or empty text has the end-of-text marker as its only feature. Each row is scored on its own full text,
regardless of its ID and other columns. Empty input produces empty output. Without labels, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.llm.corpus import doc_id, text_or_empty
from lesionlake.llm.examples import sample_labelled_texts
from lesionlake.llm.words import (
    SLICE_BYTES,
    TokenizedWords,
    to_list_array,
    to_code_points,
    hash_strings,
    configure_python_workers,
    split_batches,
    hash_windows,
)
from lesionlake.workspace import materialize

N_BUCKETS = 2**19
NGRAM_SIZES = (2, 3, 4)

# All repeated-word bigrams ("the the") share one bucket, so repetition learned from any word generalises to all words.
_END_MARK, _DOUBLED_WORD = 0, 1

# Each word expands to about 20 features, so feature bags are built in smaller batches.
_BAG_SLICE_BYTES = SLICE_BYTES // 8


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. The sample is capped at `max_examples` labelled texts and `max_entries` total bag entries."""

    max_examples: int = 6_000
    max_entries: int = 12_000_000
    dimensions: int = 8
    epochs: int = 5
    vector_rate: float = (
        50.0  # High because each embedding receives only a small fraction of a text's gradient.
    )
    output_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    vectors: np.ndarray  # Embedding matrix with one row per hash bucket.
    output: (
        np.ndarray
    )  # Output weights with one row per dimension and one column per label (0 and 1).


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> SubwordModel:
    """Train the classifier on column `label_col` of `labels`, where values above 0 indicate high-quality text."""
    configure_python_workers(docs.sparkSession)
    sample_df = sample_labelled_texts(docs, labels, label_col, config.max_examples)
    bags_df = materialize(
        sample_df.mapInArrow(
            _build_feature_bags,
            "draw BIGINT, label INT, buckets ARRAY<INT>, shares ARRAY<FLOAT>",
        )
    )
    bag_sizes = (
        bags_df.select("draw", F.size("buckets").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    draws_within_budget = bag_sizes["draw"].filter(
        np.cumsum(bag_sizes["size"].to_numpy()) <= config.max_entries
    )
    return _train_sgd(
        bags_df.filter(
            F.col("draw") <= F.lit(pc.max(draws_within_budget).as_py())
        ).toArrow(),
        config,
    )


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of label 1, for each row."""
    configure_python_workers(docs.sparkSession)
    # The output layer is linear, so it can be applied before mean pooling. Tasks then need only one scalar per bucket.
    margins = docs.sparkSession.sparkContext.broadcast(
        model.vectors @ (model.output[:, 1] - model.output[:, 0])
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            scores = 0.5 + 0.5 * np.tanh(
                _SubwordFeatures(batch["text"]).mean(margins.value) / 2
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        score_batches, "doc_id BIGINT, score DOUBLE"
    )


class _SubwordFeatures:
    """Hashed features for a batch of texts. Word-level features are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self._words = words = TokenizedWords.of(texts)
        word_hashes = hash_strings(words.vocabulary)
        ngram_hashes, ngram_word_codes = _hash_char_ngrams(words.vocabulary)
        self._word_buckets = _hashes_to_buckets(
            np.concatenate([word_hashes, *ngram_hashes])
        )
        self._word_codes = np.concatenate(
            [np.arange(len(word_hashes)), *ngram_word_codes]
        )

        bigram_starts = words.window_starts(2)
        bigram_buckets = _hashes_to_buckets(
            hash_windows(word_hashes[words.codes], 2)[bigram_starts]
        )
        bigram_buckets[words.codes[bigram_starts] == words.codes[bigram_starts + 1]] = (
            _DOUBLED_WORD
        )
        self._text_buckets = np.concatenate(
            [bigram_buckets, np.full(len(texts), _END_MARK)]
        )
        self._text_rows = np.concatenate(
            [words.owners[bigram_starts], np.arange(len(texts))]
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket `values` over the features of each text."""
        return self._total(
            values[self._word_buckets], values[self._text_buckets]
        ) / self._total(None, None)

    def _total(
        self, word_weights: np.ndarray | None, text_weights: np.ndarray | None
    ) -> np.ndarray:
        word_totals = np.bincount(self._word_codes, word_weights)[self._words.codes]
        n_texts = len(self._words.counts)
        return np.bincount(self._words.owners, word_totals, n_texts) + np.bincount(
            self._text_rows, text_weights
        )

    def bags(self) -> tuple[pa.Array, pa.Array]:
        """Return the distinct feature buckets of each text and their relative frequencies."""
        buckets_by_word = to_list_array(
            self._word_buckets[np.argsort(self._word_codes)],
            np.bincount(self._word_codes),
        )
        buckets_by_token = buckets_by_word.take(self._words.codes)
        rows = np.concatenate(
            [
                np.repeat(self._words.owners, buckets_by_token.value_lengths()),
                self._text_rows,
            ]
        )
        buckets = np.concatenate([buckets_by_token.flatten(), self._text_buckets])
        row_bucket_keys, counts = np.unique(
            rows * N_BUCKETS + buckets, return_counts=True
        )
        rows, buckets = np.divmod(row_bucket_keys, N_BUCKETS)
        weights = counts / np.bincount(rows, counts)[rows]
        lengths = np.bincount(rows)
        return to_list_array(buckets.astype(np.int32), lengths), to_list_array(
            weights.astype(np.float32), lengths
        )


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(N_BUCKETS - 2)).astype(np.int64) + 2


def _hash_char_ngrams(
    vocabulary: pa.Array,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return character n-gram hashes and their word codes per n-gram size. Words are space-padded on both sides."""
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    )
    codes = np.repeat(np.arange(len(vocabulary)), lengths)
    starts_by_size = {
        size: np.flatnonzero(
            codes[: max(0, len(codes) - size + 1)] == codes[size - 1 :]
        )
        for size in NGRAM_SIZES
    }
    hashes = [
        hash_windows(code_points, size)[starts]
        for size, starts in starts_by_size.items()
    ]
    return hashes, [codes[starts] for starts in starts_by_size.values()]


def _build_feature_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BAG_SLICE_BYTES):
        buckets, weights = _SubwordFeatures(batch["text"]).bags()
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "buckets": buckets,
                "shares": weights,
            }
        )


def _train_sgd(bags: pa.Table, config: QualityTrainingConfig) -> SubwordModel:
    """Minimise cross-entropy with per-example SGD on shuffled data, decaying the learning rates linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((N_BUCKETS, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    ).astype(np.float32)

    buckets, feature_weights = (
        [bag.values.to_numpy() for bag in bags[name]] for name in ("buckets", "shares")
    )
    targets = np.eye(2, dtype=np.float32)[(bags["label"].to_numpy() > 0).astype(int)]
    sample_order = np.argsort(bags["draw"].to_numpy())
    training_order = np.concatenate(
        [rng.permutation(sample_order) for _ in range(config.epochs)]
    )
    for step, idx in enumerate(training_order):
        active_embeddings = embeddings.take(buckets[idx], axis=0)
        hidden = feature_weights[idx] @ active_embeddings
        logits = hidden @ output_weights
        exp_logits = np.exp(logits - logits.max())
        error = (exp_logits / exp_logits.sum() - targets[idx]) * (
            1 - step / len(training_order)
        )
        embeddings[buckets[idx]] = active_embeddings - np.outer(
            feature_weights[idx], config.vector_rate * (output_weights @ error)
        )
        output_weights -= config.output_rate * np.outer(hidden, error)
    return SubwordModel(embeddings, output_weights)
