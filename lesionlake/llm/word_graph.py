"""Weighted de Bruijn graph of words that gives exact counts for all frequent phrases of up to four words.

An edge is a 4-gram weighted by its count. It connects the node of its first three words to the node of its last
three. Every occurrence of a node either continues along an edge or ends its text segment, so

    count(node) = total weight of its outgoing edges + number of segments that end with it

Bigram counts are derived from nodes in the same way, and unigram counts from bigrams. Only edges and segment endings
are read from the texts.

Nearly all edges fall below the minimum count. Once its weight is known, an infrequent edge is rolled up into the
residual count (`rest`) of its node, like the segment endings; an infrequent node is rolled up into its bigram, and so
on. Total weight is preserved, so every count that reaches the minimum is exact. Frequent edges are compacted into paths
through unary nodes, whose occurrences all share one incoming and one outgoing edge. A passage that is always quoted in
full is therefore stored as a single row.

Texts are split into segments at `.,;:!?` and line breaks, then into words at spaces and tabs, with ASCII letters
lowercased. All counts are per `lang`, with null mapped to 'und'. Null texts are treated as empty, and long texts are
never truncated. Rows are not deduplicated. Ids and other columns are ignored, and empty input gives an empty graph.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.execution import get_target_parallelism
from lesionlake.functions.draws import KeyedRandom
from lesionlake.llm.corpus import estimate_partition_count, text_or_empty
from lesionlake.llm.words import (
    TokenizedWords,
    to_list_array,
    extend_hashes,
    hash_strings,
    configure_python_workers,
    split_batches,
)
from lesionlake.workspace import materialize

EDGE_WORDS = 4
UNKNOWN_LANGUAGE = "und"

# Approximate amount of text per bucket. The edges of each bucket are aggregated in memory.
BUCKET_TEXT_BYTES = 4 * 2**20

_SEGMENT_DELIMITER_PATTERN = r"[.,;:!?\x0A-\x0D]"

# Candidate prefix lengths, in words, for an edge's bucket key. The shortest prefix that is not a hot key is used.
_PREFIX_LENGTHS = (1, 2, EDGE_WORDS)
_MAX_HOT_OPENINGS = 2**22
_MAX_TASKS = 2**16
_MAX_UNSUMMED_RUNS = 2**20


@dataclass(frozen=True)
class WordGraph:
    """Compacted de Bruijn graph.

    Attributes:
        paths: one row per maximal unary path, with its `lang`, its `words` and the weight `n` shared by its edges.
        rests: residual counts, with `lang`, a `phrase` of `n_words` < 4, and the number `n` of its occurrences that
            end a segment or were rolled up from infrequent longer phrases.
    """

    paths: DataFrame
    rests: DataFrame
    min_count: int

    def phrase_counts(self) -> DataFrame:
        """Return `lang`, `phrase`, `n_words` and count `n` for all frequent phrases.

        The empty phrase holds the total word count.
        """
        offsets = F.sequence(F.lit(0), F.size("words") - EDGE_WORDS)
        ngrams = F.transform(
            offsets,
            lambda i: F.concat_ws(
                " ", *[F.get("words", i + k) for k in range(EDGE_WORDS)]
            ),
        )
        edges = self.paths.select(
            "lang",
            F.posexplode(ngrams).alias("place", "phrase"),
            F.lit(EDGE_WORDS).alias("n_words"),
            "n",
        )
        # Interior nodes have the weight of their path, so only the nodes where paths start need aggregating.
        junctions = _roll_up_counts(
            edges.where("place = 0"), self.rests, EDGE_WORDS - 1
        )
        counts = [
            edges.drop("place"),
            _truncate_phrases(edges.where("place > 0")).unionByName(junctions),
        ]
        for n_words in reversed(range(EDGE_WORDS - 1)):
            counts.append(_roll_up_counts(counts[-1], self.rests, n_words))
        return reduce(DataFrame.unionByName, counts).where(
            f"n >= {self.min_count} OR n_words = 0"
        )


def build_word_graph(
    docs: DataFrame,
    min_count: int = 30,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
    probe_share: float = 0.01,
) -> WordGraph:
    """Build the word graph of all texts. An edge or phrase is frequent if it occurs at least `min_count` times.

    A single large shuffle partitions edges into buckets by prefix, so each bucket can roll up several levels
    locally. To handle skew, a `probe_share` fraction of the texts is sampled first to find prefixes that are too
    frequent for one bucket. The sample and the bucket size only affect partitioning, never the resulting counts.
    """
    spark = docs.sparkSession
    configure_python_workers(spark)
    # Within tasks, each phrase is prefixed with its language, hex-encoded so that it is always a single word.
    lang = F.hex(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(lang.alias("lang"), text_or_empty())
    n_buckets = max(
        estimate_partition_count(texts, bucket_text_bytes),
        get_target_parallelism(spark),
    )
    hot_prefixes = _find_hot_prefixes(
        texts.where(KeyedRandom("text").chance("probe", probe_share)), n_buckets
    )

    def reduce_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for table in _aggregate_bucket(
            _unpack_runs(batches), key[1].as_py(), min_count
        ):
            yield from table.select(["phrase", "rest"]).to_batches()

    buckets = _partition_runs(texts, hot_prefixes, n_buckets).repartitionById(
        min(n_buckets, _MAX_TASKS), "bucket"
    )
    partial_counts = buckets.groupBy("bucket", "dealt_by").applyInArrow(
        reduce_bucket, "phrase STRING, rest BIGINT"
    )
    total_counts = (
        partial_counts.where("rest > 0").groupBy("phrase").agg(F.sum("rest").alias("n"))
    )
    weights = total_counts.withColumn("parts", F.split("phrase", " ")).selectExpr(
        "string(unhex(parts[0])) AS lang",
        f"array_join(slice(parts, 2, {EDGE_WORDS}), ' ') AS phrase",
        "size(parts) - 1 AS n_words",
        "n",
    )
    weights = materialize(weights, free_shuffles=True)
    edges = weights.where(f"n_words = {EDGE_WORDS}")
    residuals = weights.where(f"n_words < {EDGE_WORDS}")
    return WordGraph(
        materialize(
            _compact_paths(edges, _roll_up_counts(edges, residuals, EDGE_WORDS - 1))
        ),
        residuals,
        min_count,
    )


def slice_phrase(count: Column | int) -> Column:
    """Return the first `count` words of `phrase`, or the last ones if `count` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.lit(count))


def _runs(batch: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
    """Count the edges and segment endings in a batch of texts.

    Every word starts one n-gram, which is an edge unless the end of its segment truncates it. Returns the distinct
    n-grams as `phrase` and `n`, and their prefix hashes with one row per prefix length.
    """
    tables, prefix_hashes = [], []
    for lang in pc.unique(batch["lang"]):
        texts = pc.ascii_lower(batch["text"].filter(pc.equal(batch["lang"], lang)))
        words = TokenizedWords.of(
            pc.split_pattern_regex(texts, _SEGMENT_DELIMITER_PATTERN).flatten()
        )
        phrases = words.vocabulary
        codes = words.codes.astype(np.int64)
        hashes = extend_hashes(hash_strings(phrases), hash_strings(pa.array([lang])))[
            None
        ]
        for width in _PREFIX_LENGTHS[
            :-1
        ]:  # Pair words into bigrams, then into edges. Next code 0 means no successor.
            next_codes = np.zeros_like(codes)
            next_codes[:-width] = (codes[width:] + 1) * (
                words.owners[width:] == words.owners[:-width]
            )
            pair_keys, codes = np.unique(
                codes * (len(phrases) + 1) + next_codes, return_inverse=True
            )
            left, right = np.divmod(pair_keys, len(phrases) + 1)
            halves = phrases.take(left), phrases.take(
                pa.array(right - 1, mask=right == 0)
            )
            phrases = pc.binary_join_element_wise(*halves, " ", null_handling="skip")
            pair_hashes = extend_hashes(
                extend_hashes(hashes[-1, left], width),
                np.insert(hashes[-1], 0, 0)[right],
            )
            hashes = np.vstack([hashes[:, left], pair_hashes])
        tables.append(
            pa.table(
                {
                    "phrase": pc.binary_join_element_wise(lang, phrases, " "),
                    "n": np.bincount(codes),
                }
            )
        )
        prefix_hashes.append(hashes)
    return pa.concat_tables(tables), np.hstack(prefix_hashes).view(np.int64)


def _find_hot_prefixes(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Return the hashes of the one- and two-word prefixes whose n-grams would fill a quarter of a bucket.

    Each must exceed a minimum share of all n-grams, which limits the result to `_MAX_HOT_OPENINGS` hashes.
    """

    def count_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, prefix_hashes in map(_runs, split_batches(batches)):
            yield pa.record_batch(
                list(np.unique(prefix_hashes[:-1], return_counts=True)),
                ["opening", "n"],
            )

    partial_counts = texts.mapInArrow(count_prefixes, "opening BIGINT, n BIGINT")
    counts = materialize(partial_counts.groupBy("opening").agg(F.sum("n").alias("n")))
    threshold = (counts.agg(F.sum("n")).first()[0] or 0) / min(
        8 * n_buckets, _MAX_HOT_OPENINGS
    )
    return counts.where(F.col("n") > threshold).toArrow()["opening"].to_numpy()


def _partition_runs(
    texts: DataFrame, hot_prefixes: np.ndarray, n_buckets: int
) -> DataFrame:
    """Pack n-grams into one row per text batch, `bucket` and `dealt_by` (the prefix length used as the bucket key)."""
    hot_index = texts.sparkSession.sparkContext.broadcast(pd.Index(hot_prefixes))

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams, prefix_hashes in map(_runs, split_batches(batches)):
            levels = np.cumprod(
                [
                    hot_index.value.get_indexer(hashes) >= 0
                    for hashes in prefix_hashes[:-1]
                ],
                axis=0,
            ).sum(axis=0)
            keys = levels * n_buckets + levels.choose(prefix_hashes) % n_buckets
            order = np.argsort(
                keys.astype(np.min_scalar_type(len(_PREFIX_LENGTHS) * n_buckets)),
                kind="stable",
            )
            unique_keys, sizes = np.unique(keys, return_counts=True)
            phrases, counts = (
                to_list_array(column.combine_chunks().take(order), sizes)
                for column in ngrams.columns
            )
            yield pa.record_batch(
                {
                    "bucket": pa.array(unique_keys % n_buckets, pa.int32()),
                    "dealt_by": np.take(_PREFIX_LENGTHS, unique_keys // n_buckets),
                    "phrases": pc.binary_join(phrases, "\n"),
                    "counts": counts.cast(pa.list_(pa.int32())),
                }
            )

    return texts.mapInArrow(
        assign_buckets, "bucket INT, dealt_by BIGINT, phrases STRING, counts ARRAY<INT>"
    )


def _unpack_runs(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Unpack a bucket's n-grams, aggregating periodically so that those repeated in every batch do not pile up."""
    tables, n_buffered = [], 0
    for batch in batches:
        counts = batch["counts"].flatten().cast(pa.int64())
        phrases = pc.split_pattern(batch["phrases"], "\n").flatten()
        tables.append(pa.table({"phrase": phrases, "n": counts, "rest": counts}))
        if (n_buffered := n_buffered + len(counts)) > _MAX_UNSUMMED_RUNS:
            tables, n_buffered = [_sum_by_phrase(*tables)], 0
    return pa.concat_tables(tables)


def _sum_by_phrase(*tables: pa.Table) -> pa.Table:
    ngrams = pa.concat_tables(tables)
    phrases = ngrams["phrase"].combine_chunks().dictionary_encode()
    sums = {}
    for name in ("n", "rest"):
        sums[name] = np.zeros(len(phrases.dictionary), np.int64)
        np.add.at(sums[name], phrases.indices.to_numpy(), ngrams[name].to_numpy())
    return pa.table({"phrase": phrases.dictionary, **sums})


def _aggregate_bucket(
    ngrams: pa.Table, prefix_length: int, min_count: int
) -> Iterator[pa.Table]:
    """Yield a bucket's frequent phrases, then the partial counts of phrases shorter than `prefix_length`.

    A bucket holds all occurrences of its phrases of at least `prefix_length` words, so those can be pruned locally.
    Each phrase adds its count `n` to its parent, the phrase without its last word. A frequent phrase is emitted with
    its `rest`; an infrequent one adds its `rest` to the parent as well.
    """
    lengths = pc.count_substring(ngrams["phrase"], " ").to_numpy()
    rolled_up = ngrams[:0]
    for n_words in range(EDGE_WORDS, prefix_length - 1, -1):
        level = _sum_by_phrase(ngrams.filter(lengths == n_words), rolled_up)
        is_frequent = pc.greater_equal(level["n"], min_count)
        yield level.filter(is_frequent)
        parents = pc.list_element(
            pc.split_pattern(level["phrase"], " ", max_splits=1, reverse=True), 0
        )
        rolled_up = pa.table(
            {
                "phrase": parents,
                "n": level["n"],
                "rest": pc.if_else(is_frequent, 0, level["rest"]),
            }
        )
    yield _sum_by_phrase(ngrams.filter(lengths < prefix_length), rolled_up)


def _truncate_phrases(counts: DataFrame) -> DataFrame:
    n_words = F.col("n_words") - 1
    return counts.select(
        "lang", slice_phrase(n_words).alias("phrase"), n_words.alias("n_words"), "n"
    )


def _roll_up_counts(
    child_counts: DataFrame, residuals: DataFrame, n_words: int
) -> DataFrame:
    """Count the phrases of length `n_words` by summing their residuals and the counts of their one-word extensions."""
    partial_counts = _truncate_phrases(child_counts).unionByName(
        residuals.where(F.col("n_words") == n_words)
    )
    return partial_counts.groupBy("lang", "phrase", "n_words").agg(
        F.sum("n").alias("n")
    )


def _compact_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Merge frequent edges into paths by pointer jumping, which takes O(log(path length)) joins.

    A node is unary if one incoming and one outgoing edge each carry its full count. Unary nodes cannot form a cycle,
    since every occurrence starts somewhere, and a path is never longer than the text segments that contain it.
    """
    in_edges, out_edges = (
        edges.select(
            "lang",
            slice_phrase(sign * (EDGE_WORDS - 1)).alias("node"),
            "n",
            F.col("phrase").alias(name),
        )
        for sign, name in ((-1, "earlier"), (1, "phrase"))
    )
    unary_nodes = nodes.selectExpr("lang", "phrase AS node", "n").join(
        in_edges, ["lang", "node", "n"]
    )
    # Link each edge that continues a path to its ancestor `earlier`, which is `place` edges before it.
    links = materialize(
        out_edges.join(unary_nodes, ["lang", "node", "n"]).selectExpr(
            "lang", "phrase", "earlier", "1 AS place"
        )
    )
    jump_distance = 1
    while not links.where(F.col("place") == jump_distance).isEmpty():
        ancestors = links.selectExpr(
            "lang", "phrase AS earlier", "earlier AS beyond", "place AS further"
        )
        jump_exprs = (
            "coalesce(beyond, earlier) AS earlier",
            "place + coalesce(further, 0) AS place",
        )
        links = materialize(
            links.join(ancestors, ["lang", "earlier"], "left").selectExpr(
                "lang", "phrase", *jump_exprs
            )
        )
        jump_distance *= 2

    fragment = F.when(F.isnull("place"), F.col("phrase")).otherwise(slice_phrase(-1))
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("place", fragment.alias("added")))
    )["added"]
    return (
        edges.join(links, ["lang", "phrase"], "left")
        .groupBy("lang", F.coalesce("earlier", "phrase").alias("first_edge"), "n")
        .agg(F.split(F.array_join(sorted_fragments, " "), " ").alias("words"))
        .select("lang", "words", "n")
    )
