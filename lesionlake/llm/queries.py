"""Jobs that run the text operators with default settings on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.execution import repartition_small_scan
from lesionlake.llm.collocations import mine_collocations
from lesionlake.llm.corpus import read_table
from lesionlake.llm.decontamination import flag_contaminated
from lesionlake.llm.fill_in_middle import fill_in_middle, restore_text
from lesionlake.llm.jaccard_join import group_near_duplicates
from lesionlake.llm.language_id import fit_language_models, identify_languages
from lesionlake.llm.packing import pack_documents
from lesionlake.llm.personal_data import PII_DETECTORS, find_personal_data
from lesionlake.llm.quality_classifier import fit_quality_model, score_quality
from lesionlake.llm.quality_rules import apply_quality_rules, fit_references
from lesionlake.llm.spans import RegexDetector, describe, filter_spans_by_kind
from lesionlake.llm.token_files import write_token_files
from lesionlake.llm.tool_calls import format_chats
from lesionlake.llm.toxicity import fit_severity_from_flags, score_toxicity
from lesionlake.workspace import output_folder

N_FOLDS = 5
MIN_QUALITY_SCORE = 0.3

# About four million tokens. Larger conversations are split into numbered parts so no task has to hold one in full.
CHAT_PART_BYTES = 16 * 2**20


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a severity model on the toxicity flags in `labels` and return each document's expected severity."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(
        docs, fit_severity_from_flags(docs, read_table(spark, data_dir, "labels"))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document, along with any other terms that would reveal it."""
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"))
    spans = F.col("spans")
    return pii_df.select(
        "doc_id",
        *_summarise_spans(spans, PII_DETECTORS),
        _count_spans(filter_spans_by_kind(spans, "term")).alias("n_terms"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the length, repetition and language divergence rules."""
    docs = _read_documents(spark, data_dir)
    return apply_quality_rules(docs, fit_references(docs))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each document chunk."""
    chunks_df = pack_documents(_read_documents(spark, data_dir)).select(
        "sequence_id", F.inline("pieces")
    )
    return chunks_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as wavelet-matrix shards, then read back each document's location and checksum."""
    output_path = output_folder(spark, "token_files", output_dir)
    return write_token_files(
        _read_documents(spark, data_dir), f"{output_path}/shards"
    ).documents(with_ids=False)


def token_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as shards, then query them for each token's frequency and first occurrence.

    Rare tokens tend to be undertrained, and the first occurrence shows what kind of text they come from.
    """
    output_path = output_folder(spark, "token_usage", output_dir)
    return write_token_files(
        _read_documents(spark, data_dir), f"{output_path}/shards"
    ).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of `labels` and score all documents. The other 20% are marked `held_out`."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_held_out()
    scores_df = score_quality(
        docs,
        fit_quality_model(
            docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
        ),
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a `benchmark` passage, with the matching items and overlap length."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def chat_records(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Serialise each conversation as canonical JSON, with tool calls linked, ordered and validated against `tools`."""
    return format_chats(turns, tools, CHAT_PART_BYTES)


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the documents and return digests of each output and its restored text."""
    return fill_in_middle(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict every document's language. The other 20% are marked `held_out`."""
    docs = _read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, fit_language_models(docs.filter(~_is_held_out()))
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, ranked by association score."""
    return mine_collocations(_read_documents(spark, data_dir))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def _count_spans(spans: Column) -> Column:
    return F.size(spans).cast("long")


def _summarise_spans(spans: Column, detectors: Sequence[RegexDetector]) -> list[Column]:
    """Return columns with the span count per detector, a digest of the detectors' spans, and a listing of all spans."""
    kinds = [detector.kind for detector in detectors]
    return [
        *[
            _count_spans(filter_spans_by_kind(spans, kind)).alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(describe(filter_spans_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        describe(spans).alias("spans"),
    ]
