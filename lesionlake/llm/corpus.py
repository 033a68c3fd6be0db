"""Corpus table schemas, and helpers to join results back to documents, avoiding a text shuffle where possible."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionlake.operators import joins
from lesionlake.workspace import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Estimated size of a document key in a hash table, including overhead.
KEY_BYTES = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Build a composite join key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("fingerprint")).alias(
        "key"
    )


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Return the partition count (at least 1) needed for about `partition_bytes` of text per partition."""
    total_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0]
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_document_key(
    docs: DataFrame, results: DataFrame, how: str, value_bytes: Column | int = 0
) -> DataFrame:
    """Join `docs` to `results`, whose `key` column contains document keys.

    `results` is materialized and its size estimated, with `value_bytes` as the row size excluding the key. If it is
    small enough, it is broadcast to avoid shuffling the document text. Otherwise a sort-merge join shuffles both sides.
    """
    results = materialize(results)
    n_bytes = results.agg(F.sum(F.lit(KEY_BYTES) + value_bytes)).first()[0] or 0
    join_key = unique_column_name(docs, "key")
    results = results.withColumnRenamed("key", join_key)
    results = (
        F.broadcast(results)
        if n_bytes <= joins.MAX_BROADCAST_BYTES
        else results.hint("merge")
    )
    return docs.join(results, F.equal_null(document_key(), join_key), how).drop(
        join_key
    )
