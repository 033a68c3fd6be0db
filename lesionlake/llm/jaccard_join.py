"""An exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles in one global order, rarest first, two similar sets share a shingle within roughly their first fifth. If
both prefixes are extended by `k - 1` shingles, they share `k`. Each document chooses its own `k` by estimated cost. The
full sets of a candidate pair are fetched and compared only if the prefix overlap reaches the smaller of the two `k`.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width is a single
shingle. Null texts and texts without words have an empty set and match nothing. Each row is a separate document, so
repeated rows are duplicates of each other, and null or repeated ids do not cause a match. Texts are never truncated.
Shingles are compared by 64-bit hash. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.execution import repartition_by_keys
from lesionlake.llm.components import connected_components
from lesionlake.llm.corpus import join_by_document_key
from lesionlake.llm.shingles import BUCKET_TEXT_BYTES, find_shared_shingles
from lesionlake.operators.joins import lookup_join
from lesionlake.workspace import materialize

# Per-shingle cost of verifying a pair, relative to the cost of producing one prefix match.
_VERIFICATION_COST = 0.2

# Target number of postings per tile (salt bucket) of a shingle, and the bytes one tile count takes in a hash table.
_TILE_ENTRIES, _TILING_BYTES = 128, 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `min_percent`.

    The other two settings only affect the performance of the join, not its result.
    """

    width: int = 5
    min_percent: int = 80
    max_matches: int = 6
    bucket_text_bytes: int = BUCKET_TEXT_BYTES

    def __post_init__(self):
        if self.width < 1 or self.max_matches < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "width and max_matches must be positive, and min_percent between 1 and 100"
            )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each row's set. Duplicates are not expanded into pairs.

    A set is identified by the smallest `doc_id` that has it. The pairs have columns (`set_a`, `set_b`, `n_common`,
    `n_union`), and the membership table has (`doc_id`, `set_id`).
    """
    documents, sets = _build_shingle_sets(docs, similarity)
    postings = _build_postings(sets.withColumn("component", F.col("node")), similarity)
    edges = _verify(_match_across_components(postings), sets, similarity)
    membership = lookup_join(
        documents, F.col("digest"), sets.select("digest", "set_id"), "digest"
    )
    return (
        edges.selectExpr(
            "set_id_a AS set_a", "set_id_b AS set_b", "n_common", "n_union"
        ),
        membership.select(
            "key.doc_id", F.coalesce("set_id", "key.doc_id").alias("set_id")
        ),
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, and the `component_id` and `component_size` of its connected component.

    The component id is its smallest `doc_id`, or null if all its ids are null. `kept` marks one row with that id.
    """
    return _cluster_documents(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "component_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, deduplicating rows with the same id and text."""
    duplicate_keys = materialize(
        _cluster_documents(docs, similarity)
        .filter("component_size > 1")
        .groupBy("key")
        .agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    exact_duplicates = join_by_document_key(
        docs, duplicate_keys.filter("one_stays").select("key"), "left_semi"
    )
    return join_by_document_key(docs, duplicate_keys.select("key"), "left_anti").union(
        exact_duplicates.dropDuplicates(["doc_id", "text"])
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute connected components without enumerating every edge in a large cluster of near-duplicates.

    Each set is first compared with the most central set containing each of its prefix shingles, which connects such a
    cluster in linear time. The exhaustive join then only considers pairs that are not yet connected.
    """
    documents, sets = _build_shingle_sets(docs, similarity)
    initial_edges = _verify(
        _match_to_centres(_build_postings(sets, similarity)), sets, similarity
    )
    parents = connected_components(initial_edges.select("node_a", "node_b"))

    postings = _build_postings(_join_component(sets, parents), similarity)
    new_edges = materialize(
        _verify(_match_across_components(postings), sets, similarity).select(
            "node_a", "node_b"
        )
    )
    if new_edges.count():
        parents = connected_components(new_edges.union(parents))

    labels = _join_component(sets, parents).select("digest", "component")
    members = materialize(
        lookup_join(documents, F.col("digest"), labels, "digest").select(
            "node",
            "key",
            "n_shingles",
            F.coalesce("component", "node").alias("component"),
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id"), "key.doc_id", "key.fingerprint", "node")
    representatives = members.groupBy(F.col("component").alias("headed")).agg(
        F.min(sort_key).alias("head"), F.count("*").alias("component_size")
    )
    return lookup_join(
        members, F.col("component"), representatives, "headed"
    ).withColumns(
        {
            "component_id": F.col("head.doc_id"),
            "kept": F.col("head.node") == F.col("node"),
        }
    )


def _join_component(sets: DataFrame, parents: DataFrame) -> DataFrame:
    return lookup_join(sets, F.col("node"), parents, "node").withColumn(
        "component", F.coalesce("parent", "node")
    )


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row with its set's `digest`, and the distinct sets with enough shared shingles to be candidates."""
    shared_shingles = find_shared_shingles(
        docs, similarity.width, similarity.bucket_text_bytes
    )
    # Number of shared shingles that can go unmatched while the set still reaches the minimum required overlap.
    slack = F.expr(
        f"int(size(shingles) - (n_shingles * {similarity.min_percent} + 99) div 100)"
    )
    is_candidate = (F.col("n_shingles") > 0) & (slack >= 0)
    # A set that contains a unique shingle cannot have an exact duplicate.
    digest = F.when(
        is_candidate & (F.size("shingles") == F.col("n_shingles")),
        F.array(F.get("shingles", 0), F.xxhash64("shingles")),
    ).otherwise(F.array("node"))
    documents = materialize(
        shared_shingles.withColumn("spare", slack).select(
            "node",
            "key",
            "n_shingles",
            "spare",
            digest.alias("digest"),
            F.when(is_candidate, F.col("shingles")).alias("shingles"),
            F.when(is_candidate, _optimal_match_count(similarity.max_matches)).alias(
                "matches"
            ),
        ),
        free_shuffles=True,
    )
    set_cols = ("n_shingles", "shingles", "spare", "matches")
    sets = (
        documents.filter("shingles IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("key.doc_id").alias("set_id"),
            *[F.first(c).alias(c) for c in set_cols],
        )
        .withColumn("prefix", F.slice("shingles", 1, F.col("spare") + F.col("matches")))
    )
    return documents, materialize(sets)


def _optimal_match_count(max_matches: int) -> Column:
    """Return the number of required prefix matches that minimizes a document's estimated cost.

    Requiring `k` matches extends the prefix, whose shingles then match `n_hits` postings of other documents. These
    yield at most `n_hits / k` candidates to verify, so a prefix grows until its next shingle is much more frequent.
    """
    max_k = F.least(F.lit(max_matches), F.size("shingles") - F.col("spare"))

    def estimate_cost(matches: Column) -> Column:
        prefix_frequencies = F.slice("frequencies", 1, F.col("spare") + matches)
        n_hits = F.aggregate(
            prefix_frequencies, F.lit(0.0), lambda acc, frequency: acc + frequency - 1
        )
        cost = n_hits + n_hits / matches * _VERIFICATION_COST * F.col("n_shingles")
        return F.struct(cost.alias("cost"), matches.alias("matches"))

    return F.array_min(F.transform(F.sequence(F.lit(1), max_k), estimate_cost))[
        "matches"
    ]


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one posting per shingle that can be a pair's first match, with the other set's maximum size as `reach`."""
    percent = similarity.min_percent
    max_overlap = f"(n_shingles * {percent} + 99) div 100 + spare - place"
    postings = sets.select(
        "*",
        F.posexplode(F.slice("prefix", 1, F.col("spare") + 1)).alias(
            "place", "shingle"
        ),
    )
    return postings.withColumn(
        "reach", F.expr(f"({max_overlap}) * {100 + percent} div {percent} - n_shingles")
    )


def _posting_struct(name: str) -> Column:
    return F.struct("n_shingles", "node", "reach").alias(name)


def _passes_size_filter() -> Column:
    return F.expr("a.n_shingles <= b.reach AND b.n_shingles <= a.reach")


def _match_to_centres(postings: DataFrame) -> DataFrame:
    """Pair each posting with its shingle's centre: the posting of the set with the fewest rarer shingles."""
    centrality = F.struct(F.col("reach") / F.col("n_shingles"), -F.col("node"))
    centres = postings.groupBy(F.col("shingle").alias("held")).agg(
        F.max_by(_posting_struct("a"), centrality).alias("a")
    )
    matches = lookup_join(
        postings.select("shingle", _posting_struct("b")),
        F.col("shingle"),
        centres,
        "held",
    )
    return matches.filter(F.expr("a.node != b.node") & _passes_size_filter())


def _match_across_components(postings: DataFrame) -> DataFrame:
    """Return all matches between a posting `b` and a posting `a` of a smaller set in a different `component`.

    Each posting is first joined to one summary row per component containing its shingle, so it is never joined to its
    own component's postings, however many there are. Postings of a frequent shingle, such as one from a template, are
    salted into tiles that go to different tasks: they are small in bytes, so adaptive query execution would otherwise
    leave all their pairs to a single task.
    """
    smaller = postings.filter("n_shingles <= reach").select(
        "shingle", "component", _posting_struct("a")
    )
    size_bounds = F.struct(
        F.min("a.n_shingles").alias("n_shingles"), F.max("a.reach").alias("reach")
    )
    summaries = smaller.groupBy("shingle", "component").agg(size_bounds.alias("a"))
    larger = postings.select(
        "shingle", F.col("component").alias("own_component"), _posting_struct("b")
    )
    tile_counts = postings.groupBy("shingle").agg(
        F.ceil(F.count("*") / _TILE_ENTRIES).alias("n_tiles")
    )
    tile_counts, n_tiles = materialize(tile_counts.filter("n_tiles > 1")), F.coalesce(
        "n_tiles", F.lit(1)
    )
    lookup_bytes = _TILING_BYTES * tile_counts.count()

    def partition_by_tile(df: DataFrame, tile: Column) -> DataFrame:
        salted = lookup_join(
            df, F.col("shingle"), tile_counts, "shingle", lookup_bytes
        ).withColumn("tile", tile)
        return repartition_by_keys(salted.drop("n_tiles"), "shingle", "tile")

    replicated = partition_by_tile(
        summaries, F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    joined = partition_by_tile(larger, F.pmod(F.xxhash64("b.node"), n_tiles)).join(
        replicated, ["shingle", "tile"]
    )
    candidates = joined.filter(
        F.expr("component != own_component") & _passes_size_filter()
    ).drop("a", "tile")
    return candidates.join(smaller, ["shingle", "component"]).filter(
        F.expr("a < b") & _passes_size_filter()
    )


def _verify(
    matches: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the matched pairs that pass the extended prefix filter and whose full sets meet the Jaccard threshold."""
    node_cols = ("a.node", "b.node")
    pairs = matches.select(
        F.least(*node_cols).alias("node_a"), F.greatest(*node_cols).alias("node_b")
    ).distinct()
    candidates = _join_pair_columns(pairs, sets, "prefix", "matches").filter(
        "size(array_intersect(prefix_a, prefix_b)) >= least(matches_a, matches_b)"
    )
    return (
        _join_pair_columns(candidates, sets, "set_id", "n_shingles", "shingles")
        .withColumn(
            "n_common",
            F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long"),
        )
        .withColumn("n_union", F.expr("n_shingles_a + n_shingles_b - n_common"))
        .filter(
            f"{100 + similarity.min_percent} * n_common >= {similarity.min_percent} * (n_shingles_a + n_shingles_b)"
        )
    )


def _join_pair_columns(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    for side in "ab":
        lookup = sets.selectExpr(
            "node", *[f"{column} AS {column}_{side}" for column in columns]
        )
        pairs = lookup_join(pairs, F.col(f"node_{side}"), lookup, "node")
    return pairs
