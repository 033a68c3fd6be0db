"""Rule-based quality filtering by divergence from per-language reference distributions.

Each text is summarised by two histograms: one over character classes, and one over the language's most common words
plus a bin for all other words. Both are compared with the language's reference using Jensen-Shannon distance (0 to
1). The character histogram detects all-caps text and symbol noise, while the word histogram detects menus, keyword
lists and foreign-language text. Histograms of short texts are noisy, so each test requires a minimum length and its
threshold is raised to allow for the expected sampling noise.

Words are split on ASCII whitespace. Null text is treated as empty and fails the minimum word count. If a text's
language is null or has no reference, the reference with the smallest word distance is used, with ties broken by
language name. If there are no references, only the base rules apply. Each row is evaluated on its own full text,
regardless of its ID and other columns, and rows are not deduplicated. Empty input produces empty output.
"""

from __future__ import annotations

import math
import string
import sys
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lesionlake.execution import collect_summary
from lesionlake.llm.corpus import doc_id, text_or_empty
from lesionlake.llm.words import (
    TokenizedWords,
    extend_hashes,
    configure_python_workers,
    split_batches,
    hash_windows,
)
from lesionlake.operators.ordering import top_n_per_group
from lesionlake.workspace import materialize

# Character classes, by Unicode category or its first letter. The last three are explicit sets and take precedence.
CHAR_CLASSES = (
    "other",
    "Ll",
    "Lu",
    "L",
    "N",
    "P",
    "S",
    string.whitespace,
    ".,;:",
    "#*$%&|<>",
)
_SPACE = len(CHAR_CLASSES) - 3
_SYMBOL = len(CHAR_CLASSES) - 1

REPEAT_WINDOW = 8
_SHARE_STEPS = 1000

_REFERENCE_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("lang", "word"), pa.string())
    | dict.fromkeys(("class", "share", "n_documents", "n_uses"), pa.int64())
)
_METRICS_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "base_failed BOOLEAN, reference_lang STRING, char_distance DOUBLE, word_distance DOUBLE"
)


@dataclass(frozen=True)
class QualityRules:
    # Base rules, which do not require a language reference.
    min_words: int = 20
    max_repeat_percent: int = 30
    # Divergence thresholds, and the minimum text lengths at which they apply.
    max_char_distance: float = 0.18
    max_word_distance: float = 0.14
    min_chars_tested: int = 100
    min_words_tested: int = 50
    # A reference is fitted for each language with at least `min_documents` documents that pass the base rules.
    n_common_words: int = 16
    min_documents: int = 10
    max_languages: int = (
        10_000  # Every task holds all references in memory, so exceeding this limit is an error.
    )


@dataclass(frozen=True)
class LanguageReference:
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: (
        np.ndarray
    )  # Relative frequency of each common word, plus a final bin for all other words.


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageReference]:
    """Fit the reference distributions of each language on all its documents that pass the base rules.

    To keep a few low-quality documents from skewing the reference, common words are ranked by document frequency
    (ties broken alphabetically), and character class proportions are medians across documents.
    """
    configure_python_workers(docs.sparkSession)

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from _compute_reference_counts(batch, rules)

    counts_df = materialize(
        docs.select(F.col("lang").cast("string"), text_or_empty())
        .where("lang IS NOT NULL")
        .mapInArrow(compute_partial_counts, from_arrow_schema(_REFERENCE_COUNTS_SCHEMA))
        .groupBy("lang", "word", "class", "share")
        .agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_uses").alias("n_uses")
        ),
        free_shuffles=True,
    )
    languages_df = (
        counts_df.groupBy("lang")
        .agg(
            F.expr("sum(n_documents) FILTER (WHERE class = 0) AS n_documents"),
            F.sum("n_uses"),
        )
        .where(F.col("n_documents") >= rules.min_documents)
    )
    n_words_by_lang = {
        lang: total
        for lang, _, total in collect_summary(languages_df, rules.max_languages)
    }
    counts_df = counts_df.where(F.col("lang").isin(list(n_words_by_lang)))
    median_share = F.percentile("share", 0.5, F.col("n_documents")).alias("share")
    medians_pdf = (
        counts_df.where("word IS NULL")
        .groupBy("lang", "class")
        .agg(median_share)
        .toPandas()
        .sort_values("class")
    )
    order_by = (F.desc("n_documents"), "word")
    common_words_pdf = top_n_per_group(
        counts_df.where("class IS NULL"), ["lang"], *order_by, n=rules.n_common_words
    ).toPandas()

    references = {}
    for lang, words in common_words_pdf.sort_values("word").groupby("lang"):
        class_medians = medians_pdf[medians_pdf["lang"] == lang]["share"].to_numpy()
        common_shares = words["n_uses"].to_numpy() / n_words_by_lang[lang]
        word_shares = np.append(common_shares, max(0, 1 - common_shares.sum()))
        references[lang] = LanguageReference(
            class_medians / max(1, class_medians.sum()),
            words["word"].tolist(),
            word_shares,
        )
    return references


def apply_quality_rules(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the text counts, the `base_failed` and `kept` flags, and the character and word distances for each row.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols` (characters in `#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by an 8-gram
    that occurs more than once). The distances and `reference_lang` are null when no comparison is possible.
    """
    configure_python_workers(docs.sparkSession)

    def compute_metrics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            stats = _TextStats(batch["text"], rules)
            distances = _compute_distances(
                stats, batch["lang"].to_numpy(zero_copy_only=False), references
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **stats.counts(), **distances}
            )

    metrics_df = docs.select(
        doc_id(), F.col("lang").cast("string"), text_or_empty()
    ).mapInArrow(compute_metrics, _METRICS_SCHEMA)
    is_char_outlier = (F.col("word_chars") >= rules.min_chars_tested) & (
        F.col("char_distance")
        > _adjusted_distance_threshold(
            rules.max_char_distance, len(CHAR_CLASSES), F.col("word_chars")
        )
    )
    is_word_outlier = (F.col("n_words") >= rules.min_words_tested) & (
        F.col("word_distance")
        > _adjusted_distance_threshold(
            rules.max_word_distance, rules.n_common_words + 1, F.col("n_words")
        )
    )
    passes_rules = ~F.col("base_failed") & ~F.coalesce(
        is_char_outlier | is_word_outlier, F.lit(False)
    )
    return metrics_df.select(
        *metrics_df.columns[:-3], passes_rules.alias("kept"), *metrics_df.columns[-3:]
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance between each row of `counts` and the `reference` distribution. No row may be all zeros."""
    probs = counts / counts.sum(axis=1, keepdims=True)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _adjusted_distance_threshold(
    max_distance: float, n_bins: int, sample_size: Column
) -> Column:
    """Relax the threshold by twice the expected divergence of `sample_size` draws from the reference itself."""
    return F.sqrt(
        max_distance**2
        + F.try_divide(F.lit(2 * (n_bins - 1) / (8 * math.log(2))), sample_size)
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class ID."""
    class_ids = {name: class_id for class_id, name in enumerate(CHAR_CLASSES)}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (
            class_ids.get(category) or class_ids.get(category[0], 0)
            for category in categories
        ),
        np.uint8,
    )
    for class_id in range(_SPACE, len(CHAR_CLASSES)):
        table[list(CHAR_CLASSES[class_id].encode())] = class_id
    return table


class _TextStats:
    """Reference-independent statistics for a batch of texts."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        self.words = TokenizedWords.of(texts)
        self._texts = texts.to_pylist()
        code_points = (
            np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in self._texts
        )
        self.classes = np.array(
            [
                np.bincount(
                    _build_char_class_table().take(text), minlength=len(CHAR_CLASSES)
                )
                for text in code_points
            ]
        )
        self._n_repeated = _count_repeated_words(self.words)
        is_repetitive = (
            100 * self._n_repeated > rules.max_repeat_percent * self.words.counts
        )
        self.base_failed = (self.words.counts < rules.min_words) | is_repetitive

    def counts(self) -> dict[str, np.ndarray]:
        non_blank_lines = (
            [line for line in text.split("\n") if line.strip(string.whitespace)]
            for text in self._texts
        )
        return {
            "n_words": self.words.counts,
            "word_chars": self.classes.sum(axis=1) - self.classes[:, _SPACE],
            "n_symbols": self.classes[:, _SYMBOL],
            "n_dup_lines": np.array(
                [len(lines) - len(set(lines)) for lines in non_blank_lines]
            ),
            "n_repeat_words": self._n_repeated,
            "base_failed": self.base_failed,
        }


def _count_repeated_words(words: TokenizedWords) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = hash_windows(words.codes.astype(np.uint64), REPEAT_WINDOW)[starts]
    window_codes = pd.factorize(
        extend_hashes(hashes, words.owners[starts].astype(np.uint64))
    )[0]
    repeated_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    newly_covered = np.minimum(
        np.diff(repeated_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        words.owners[repeated_starts], newly_covered, len(words.counts)
    ).astype(np.int64)


def _compute_reference_counts(
    batch: pa.RecordBatch, rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield counts by language: document and term frequency per word, and documents per character class proportion."""
    stats = _TextStats(batch["text"], rules)
    languages = batch["lang"].dictionary_encode()
    words = stats.words
    doc_lang_codes = languages.indices.to_numpy().astype(np.int64)
    is_valid = ~stats.base_failed & (words.counts > 0)

    def build_batch(lang_codes: np.ndarray, **columns) -> pa.RecordBatch:
        columns["lang"], nulls = languages.dictionary.take(lang_codes), pa.nulls(
            len(lang_codes)
        )
        return pa.record_batch(
            {name: columns.get(name, nulls) for name in _REFERENCE_COUNTS_SCHEMA.names}
        ).cast(_REFERENCE_COUNTS_SCHEMA)

    doc_word_keys, counts = np.unique(
        (words.owners << 32 | words.codes)[is_valid[words.owners]], return_counts=True
    )
    group_ids, lang_word_keys = pd.factorize(
        doc_lang_codes[doc_word_keys >> 32] << 32 | doc_word_keys & 0xFFFFFFFF
    )
    n_documents = np.bincount(group_ids)
    n_uses = np.bincount(group_ids, counts)
    yield build_batch(
        lang_word_keys >> 32,
        word=words.vocabulary.take(lang_word_keys & 0xFFFFFFFF),
        n_documents=n_documents,
        n_uses=n_uses,
    )

    class_counts = stats.classes[is_valid]
    shares = np.rint(
        _SHARE_STEPS * class_counts / class_counts.sum(axis=1, keepdims=True)
    ).ravel()
    class_column = {"class": np.tile(np.arange(len(CHAR_CLASSES)), len(class_counts))}
    yield build_batch(
        np.repeat(doc_lang_codes[is_valid], len(CHAR_CLASSES)),
        **class_column,
        share=shares,
        n_documents=np.ones(len(shares)),
    )


def _compute_distances(
    stats: _TextStats, langs: np.ndarray, references: Mapping[str, LanguageReference]
) -> dict[str, pa.Array]:
    words, n_texts = stats.words, len(langs)
    reference_langs = np.full(n_texts, None)
    char_distances = np.full(n_texts, np.inf)
    word_distances = np.full(n_texts, np.inf)
    missing_reference = np.array([lang not in references for lang in langs])
    for lang, reference in references.items():
        text_mask = ((langs == lang) | missing_reference) & (words.counts > 0)
        if not text_mask.any():
            continue
        n_bins = len(reference.word_shares)
        word_mask = text_mask[words.owners]
        bins = (
            pc.index_in(words.vocabulary, pa.array(reference.common_words))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        counts = np.bincount(
            words.owners[word_mask] * n_bins + bins[words.codes[word_mask]],
            minlength=n_texts * n_bins,
        )
        distances = np.full(n_texts, np.inf)
        distances[text_mask] = jensen_shannon_distance(
            counts.reshape(n_texts, n_bins)[text_mask], reference.word_shares
        )
        is_closer = distances < word_distances
        reference_langs[is_closer], word_distances[is_closer] = (
            lang,
            distances[is_closer],
        )
        char_distances[is_closer] = jensen_shannon_distance(
            stats.classes[is_closer], reference.class_shares
        )
    return {
        "reference_lang": pa.array(reference_langs, pa.string()),
        "char_distance": pa.array(char_distances, mask=np.isinf(word_distances)),
        "word_distance": pa.array(word_distances, mask=np.isinf(word_distances)),
    }
