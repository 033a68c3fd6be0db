"""Mine collocations of two to four words using exact n-gram counts from a word-level de Bruijn graph.

A phrase's score is the minimum Dice coefficient over all two-way splits, scaled by 1,000,000. Phrases that almost
always occur within a single longer phrase are subsumed by it and excluded.

See `word_graph` for tokenisation and the handling of nulls, duplicates, long texts and extra columns. Languages
with no frequent phrases produce no rows, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lesionlake.llm.word_graph import build_word_graph, slice_phrase
from lesionlake.operators.joins import lookup_join
from lesionlake.operators.ordering import top_n_per_group
from lesionlake.workspace import materialize

# Approximate upper bound on the phrases ranked per task, as a multiple of `top`.
_TOP_K_BUCKET_FACTOR = 64


def mine_collocations(
    docs: DataFrame, min_count: int = 30, subsume_percent: int = 80, top: int = 2000
) -> DataFrame:
    """Return the `top` rows of `score_phrases` per `lang`, among phrases that occur at least `min_count` times.

    `rank` is 1-based, ordered by score descending, count descending, then phrase in byte order. `n` is the total
    word count for the language.
    """
    counts = materialize(build_word_graph(docs, min_count).phrase_counts())
    top_phrases = _top_k_per_language(
        score_phrases(counts, subsume_percent), top, counts.count()
    )
    totals = counts.filter("n_words = 0").select("lang", "n")
    return top_phrases.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: DataFrame, subsume_percent: int = 80) -> DataFrame:
    """Score each phrase in `WordGraph.phrase_counts` by its lowest-scoring split.

    Returns `lang`, `phrase`, the phrase count `a`, the counts `l` and `r` of the split's two parts, and `score`,
    computed exactly as floor(2,000,000 a / (l + r)). Ties go to the first split. A phrase is excluded if a longer
    frequent phrase accounts for at least `subsume_percent` percent of its occurrences.
    """
    phrases = counts.filter("n_words > 1").withColumnRenamed("n", "a")
    # Counts never increase with length, so it is enough to check for subsumption by phrases one word longer.
    subphrase_length = F.col("n_words") - 1
    subphrase = F.explode(
        F.array(slice_phrase(subphrase_length), slice_phrase(-subphrase_length))
    )
    extension_counts = (
        phrases.select("lang", subphrase.alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("most"))
    )
    is_subsumed = (
        f"100 * CAST(most AS DECIMAL(20)) >= {subsume_percent} * CAST(a AS DECIMAL(20))"
    )
    candidates = phrases.join(extension_counts, ["lang", "phrase"], "left").filter(
        f"most IS NULL OR NOT {is_subsumed}"
    )

    splits = candidates.withColumn(
        "k", F.explode(F.sequence(F.lit(1), subphrase_length))
    )
    for side, n_words in (("l", F.col("k")), ("r", F.col("k") - F.col("n_words"))):
        part_counts = counts.select(
            F.struct("lang", "phrase").alias("part"), F.col("n").alias(side)
        )
        splits = lookup_join(
            splits,
            F.struct("lang", slice_phrase(n_words).alias("phrase")),
            part_counts,
            "part",
        )
    score = F.expr("2000000 * CAST(a AS DECIMAL(20)) div (CAST(l AS DECIMAL(20)) + r)")
    min_split = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(min_split)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _top_k_per_language(scored: DataFrame, top: int, n_phrases: int) -> DataFrame:
    """Rank the `top` phrases per language, pruning within hash buckets first so no task sorts an entire language."""
    order = (F.desc("score"), F.desc("a"), "phrase")
    while (n_buckets := -(-n_phrases // (_TOP_K_BUCKET_FACTOR * top))) > 1:
        bucketed = scored.withColumn(
            "heat", F.pmod(F.xxhash64("phrase", F.lit(n_buckets)), F.lit(n_buckets))
        )
        scored = top_n_per_group(bucketed, ["lang", "heat"], *order, n=top).drop("heat")
        n_phrases = n_buckets * top
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return scored.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)
