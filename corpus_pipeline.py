"""Five-stage pipeline that turns raw documents into packed training sequences, writing Parquet between stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.llm.corpus import read_table
from lesionlake.llm.decontamination import drop_contaminated
from lesionlake.llm.jaccard_join import drop_near_duplicates
from lesionlake.llm.packing import pack_documents
from lesionlake.llm.personal_data import redact_personal_data
from lesionlake.llm.secret_scan import redact_secrets
from lesionlake.llm.toxicity import drop_toxic, fit_severity_from_flags
from lesionlake.workspace import output_folder, write_and_reload


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and use it to filter out toxic documents."""
    return drop_toxic(
        docs, fit_severity_from_flags(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, even with a few words changed."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials, then personal identifiers and the terms that reveal them, and recompute `n_chars`."""
    redacted = write_and_reload(
        redact_secrets(docs), output_folder(spark, "without_secrets")
    )
    return redact_personal_data(redacted).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of token ids, with the `doc_ids` and positions of each sequence's pieces."""
    return pack_documents(docs).withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Their tables are kept in a new folder within `spark.checkpoint.dir`.

    Null and empty texts pass every filter and are packed as the end id alone. Of repeated rows with words, one
    stays. A very long text is judged whole and packed in several pieces. Rows with null ids are treated like all
    others, further columns reach the packing stage unchanged, and no documents give no sequences.
    """
    output_dir = output_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
