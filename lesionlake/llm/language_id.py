"""Language identification with unigram models over a fixed vocabulary, marginalised over all segmentations.

Each language has its own probability distribution over the pieces of a fixed, public byte-level vocabulary. The
likelihood of a text is the sum over all of its segmentations into those pieces (Kudo, 2018), which avoids tokenizer
bias towards any language. The probabilities are fitted by expectation maximisation (EM): tasks compute expected piece
counts over the distinct chunks of each language, and Spark aggregates them.

Texts are lowercased, prefixed with a space and never truncated. A text that is null or has no letters is labelled 'und'
with score 0, as is every text if the model has no languages. Ties are broken by language name. Each input row produces
one output row, regardless of its id and other columns, and empty input produces empty output.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import collect_summary, create_local_dataframe
from lesionlake.functions.draws import KeyedRandom
from lesionlake.llm.corpus import doc_id, text_or_empty
from lesionlake.llm.lattice import PieceVocabulary, iter_lattices
from lesionlake.llm.words import (
    to_list_array,
    flatten_to_numpy,
    configure_python_workers,
    split_batches,
)
from lesionlake.operators.ordering import top_n_per_group
from lesionlake.workspace import materialize

UNDETERMINED_LANGUAGE = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The model is broadcast to every task and takes 200 KB per language with 50,000 pieces.
MAX_LANGUAGES = 500

# Number of languages scored per pass over a lattice, to bound memory usage.
_LANGUAGE_BATCH_SIZE = 16


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models: `log_probabilities` has shape (pieces, languages) and `log_priors` has one entry per language."""

    pieces: PieceVocabulary
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with shape (texts, languages). Texts must not be null."""
        chunks, n_chunks = self.pieces.chunks(_normalise_texts(texts))
        text_indices = np.repeat(np.arange(len(texts)), n_chunks)
        chunk_codes = chunks.indices.to_numpy()
        totals = np.zeros((len(texts), len(self.languages)))
        for rows, lattice in iter_lattices(self.pieces, chunks.dictionary):
            in_slice = np.flatnonzero(
                (chunk_codes >= rows.start) & (chunk_codes < rows.stop)
            )
            slice_text_indices = text_indices[in_slice]
            local_codes = chunk_codes[in_slice] - rows.start
            for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
                batch_log_probs = np.ascontiguousarray(
                    self.log_probabilities[:, start : start + _LANGUAGE_BATCH_SIZE]
                )
                for lang_index, chunk_scores in enumerate(
                    lattice.log_likelihoods(batch_log_probs).T, start
                ):
                    totals[:, lang_index] += np.bincount(
                        slice_text_indices, chunk_scores[local_codes], len(texts)
                    )
        return totals

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the Parquet tables `pieces` and `languages`, which must not exist yet. The vocabulary is included."""
        rows = to_list_array(
            self.log_probabilities.ravel(),
            np.full(self.pieces.size, len(self.languages)),
        )
        pieces = {
            "number": np.arange(self.pieces.size),
            "spelling": self.pieces.spellings,
            "log_probabilities": rows,
        }
        spark.createDataFrame(pa.table(pieces)).write.parquet(f"{path}/pieces")
        languages = zip(range(len(self.languages)), self.languages, self.log_priors)
        create_local_dataframe(
            spark, languages, "number INT, lang STRING, log_prior DOUBLE"
        ).write.parquet(f"{path}/languages")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModels:
        """Load models written by `save`, so that an unlabelled corpus is scored exactly like the training corpus."""
        languages = sorted(
            collect_summary(spark.read.parquet(f"{path}/languages"), MAX_LANGUAGES)
        )
        pieces = (
            spark.read.parquet(f"{path}/pieces").toArrow().sort_by("number")
        )  # Bounded by the model size.
        return cls(
            PieceVocabulary(pieces["spelling"].to_pylist()),
            [row.lang for row in languages],
            np.array([row.log_prior for row in languages]),
            flatten_to_numpy(pieces["log_probabilities"]).reshape(
                len(pieces), len(languages)
            ),
        )


def read_piece_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Read a vocabulary from a .tiktoken rank file, defaulting to the multilingual one in `TOKENIZER_DIR`."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return PieceVocabulary(
        list(
            filter(None, (base64.b64decode(line.partition(b" ")[0]) for line in lines))
        )
    )


def fit_language_models(
    docs: DataFrame,
    vocabulary: PieceVocabulary | None = None,
    max_examples: int = 2000,
    iterations: int = 4,
    smoothing: float = 0.01,
) -> LanguageModels:
    """Fit one model per language from `text` and `lang`, skipping documents with no label or no letters.

    Args:
        max_examples: maximum number of training texts per language. Texts are deduplicated, sampled by hash and not
            truncated. The priors are computed from all rows.
        smoothing: weight of the uniform distribution mixed into each model, so that a piece unseen in every language
            penalises all languages equally.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or read_piece_vocabulary()
    configure_python_workers(spark)
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty()).filter(
        F.isnotnull("lang") & _has_letter()
    )
    labelled = labelled.withColumn(
        "draw", KeyedRandom("text").unit("language examples")
    )
    stats = labelled.groupBy("lang").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("draw").alias("n_texts")
    )
    stats = sorted(collect_summary(stats, MAX_LANGUAGES))
    n_rows = np.array([row.n_rows for row in stats])

    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    examples = _sample_per_language(
        labelled, {row.lang: row.n_texts for row in stats}, max_examples
    )
    chunks = materialize(_count_chunks(examples, vocabulary_bc))
    log_probabilities = np.full(
        (vocabulary.size, len(stats)), -np.log(vocabulary.size), np.float32
    )
    for _ in range(iterations if stats else 0):
        counts = _compute_expected_counts(chunks, vocabulary_bc, log_probabilities)
        probabilities = (1 - smoothing) * counts / counts.sum(
            axis=0
        ) + smoothing / vocabulary.size
        log_probabilities = np.log(probabilities).astype(np.float32)
    return LanguageModels(
        vocabulary,
        [row.lang for row in stats],
        np.log(n_rows / n_rows.sum()),
        log_probabilities,
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's `doc_id`, most likely language (`lang_pred`) and its posterior probability (`score`)."""
    configure_python_workers(docs.sparkSession)
    if not models.languages:
        return docs.select(
            doc_id(),
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
            F.lit(0.0).alias("score"),
        )
    models_bc = docs.sparkSession.sparkContext.broadcast(models)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*models_bc.value.languages, UNDETERMINED_LANGUAGE])
        for batch in split_batches(batches):
            log_joint = (
                models_bc.value.log_likelihoods(batch["text"])
                + models_bc.value.log_priors
            )
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            predictions = labels.take(
                np.where(has_letter, log_joint.argmax(axis=1), len(labels) - 1)
            )
            scores = has_letter / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "has_letter", _has_letter()
    )
    return texts.mapInArrow(
        predict_batches, "doc_id BIGINT, lang_pred STRING, score DOUBLE"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and prepend a space, since word-initial pieces include their leading space."""
    return pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")


def _sample_per_language(
    labelled: DataFrame, n_texts: Mapping[str, int], max_examples: int
) -> DataFrame:
    """Sample the distinct texts with the lowest `draw` per language, identified by its index `number`.

    Rows are pre-filtered by a threshold on `draw`, so only about twice the sample size is shuffled.
    """
    thresholds = [
        (lang, index, (2 * max_examples + 30) / max(n, 1))
        for index, (lang, n) in enumerate(n_texts.items())
    ]
    thresholds = create_local_dataframe(
        labelled.sparkSession,
        thresholds,
        "lang STRING, number INT, highest_draw DOUBLE",
    )
    candidates = (
        labelled.join(F.broadcast(thresholds), "lang")
        .filter("draw <= highest_draw")
        .dropDuplicates(["number", "draw"])
    )
    return top_n_per_group(candidates, ["number"], "draw", n=max_examples).select(
        "number", "text"
    )


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for lang_index in pc.unique(batch["number"]).to_pylist():
            yield lang_index, batch.filter(pc.equal(batch["number"], lang_index))


def _count_chunks(
    examples: DataFrame, vocabulary_bc: Broadcast[PieceVocabulary]
) -> DataFrame:
    """Count the occurrences `n` of each `chunk` per language. EM iterates over these counts instead of the texts."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang_index, batch in _split_by_language(split_batches(batches)):
            chunks, _ = vocabulary_bc.value.chunks(_normalise_texts(batch["text"]))
            counts = np.bincount(chunks.indices.to_numpy())
            lang_indices = np.full(len(counts), lang_index, np.int32)
            yield pa.record_batch(
                {
                    "number": lang_indices,
                    "chunk": chunks.dictionary.cast(pa.binary()),
                    "n": counts,
                }
            )

    partial_counts = examples.mapInArrow(
        count_batches, "number INT, chunk BINARY, n BIGINT"
    )
    return (
        partial_counts.groupBy("number", "chunk")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("number")
    )


def _compute_expected_counts(
    chunks: DataFrame,
    vocabulary_bc: Broadcast[PieceVocabulary],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Run the E-step and return expected piece counts per language, with the same shape as `log_probabilities`."""
    log_probs_bc = chunks.sparkSession.sparkContext.broadcast(log_probabilities)

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang_index, batch in _split_by_language(batches):
            piece_counts = sum(
                lattice.expected_counts(
                    log_probs_bc.value[:, lang_index], batch["n"][rows].to_numpy()
                )
                for rows, lattice in iter_lattices(vocabulary_bc.value, batch["chunk"])
            )
            ids = np.flatnonzero(piece_counts)
            yield pa.record_batch(
                {
                    "number": np.full(len(ids), lang_index, np.int32),
                    "piece": ids,
                    "uses": piece_counts[ids],
                }
            )

    partial_counts = chunks.mapInArrow(
        compute_partial_counts, "number INT, piece BIGINT, uses DOUBLE"
    )
    totals = (
        partial_counts.groupBy("number", "piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )  # Bounded by the model size.
    counts = np.zeros(log_probabilities.shape)
    counts[totals["piece"].to_numpy(), totals["number"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return counts
