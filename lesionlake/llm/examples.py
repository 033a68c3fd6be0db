"""Draw a size-limited sample of labelled documents for training the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionlake.execution import repartition_by_keys
from lesionlake.llm.corpus import doc_id, text_or_empty
from lesionlake.workspace import materialize


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return up to `max_examples` distinct, untruncated texts, each with its `label` and a unique random key `draw`.

    Labelled ids are sampled by hash, so the result does not depend on partitioning. Labels with a null id or value,
    or without a matching document, are ignored. Duplicate texts are merged into one example, which takes the highest
    label if their labels conflict.
    """
    sampled_labels = (
        labels.select(doc_id(), F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = materialize(
        docs.select(doc_id(), text_or_empty())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("text").alias("draw"))
        .agg(F.first("text").alias("text"), F.max("label").alias("label"))
    )
    # One id can map to many texts, so apply the limit to the texts as well.
    hash_cutoff = (
        examples.select("draw")
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .first()[0]
    )
    return repartition_by_keys(
        examples.filter(F.col("draw") <= F.lit(hash_cutoff)), "draw"
    )
