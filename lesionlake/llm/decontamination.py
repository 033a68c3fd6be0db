"""Detect benchmark contamination in training documents with spaced seeds, using only Spark SQL functions.

A document overlaps a benchmark item if a 13-word window of each matches with at most two substitutions. Words are
case-insensitive runs of letters and digits, so punctuation and formatting are ignored. A seed is the hash of the words
selected by a mask; it is unaffected by substitutions at the positions the mask skips. The masks guarantee that every
overlap contains an intact seed, so joining on seeds and verifying the context of each hit has no false negatives.

Items of 8 to 12 words must match in full, with at most one substitution, and use their own shorter masks. Shorter
items are treated as common phrases: exact matches are always reported, but a document is only contaminated if it
consists of the phrase. Null texts, texts without words and an empty benchmark produce no overlaps. A passage shared by
several items is attributed to all of them. Each row is evaluated on its own full text, regardless of its id and other
columns. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.execution import collect_summary
from lesionlake.llm.corpus import document_key, join_by_document_key, text_or_empty
from lesionlake.llm.spans import extract_terms
from lesionlake.operators.joins import lookup_join
from lesionlake.workspace import materialize

# The Bloom filter uses eight 64-bit cells per seed, in rows of 64 cells, capped at 128 MB regardless of benchmark size.
_CELLS_PER_SEED = 8
_ROW_BITS = 6
_MAX_CELL_BITS = 24


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap thresholds and the seed masks used to detect overlaps. In a mask, 1 selects a word and 0 skips it."""

    window: int = 13
    max_substitutions: int = 2
    masks: Sequence[str] = ("11110111", "110011111", "11101001011")
    short_window: int = (
        8  # Minimum item length, in words, for seed matching within longer texts.
    )
    short_masks: Sequence[str] = ("1011111", "1110111", "1111101")
    max_passages_per_seed: int = (
        64  # Seeds shared by more passages are extended. Does not affect results.
    )

    def __post_init__(self):
        for window, substitutions, placements in (
            (self.window, self.max_substitutions, self.placements()),
            (self.short_window, self.short_substitutions, self.placements(short=True)),
        ):
            seeds = [
                {offset + pos for pos in self.places(mask)}
                for mask, offset in placements
            ]
            for substituted_positions in combinations(range(window), substitutions):
                if not any(seed.isdisjoint(substituted_positions) for seed in seeds):
                    raise ValueError(
                        f"substitutions at {substituted_positions} would break every seed"
                    )

    @property
    def short_substitutions(self) -> int:
        return min(1, self.max_substitutions)

    def placements(self, short: bool = False) -> list[tuple[str, int]]:
        """Return every (mask, offset) pair for which the mask fits within its window."""
        masks, window = (
            (self.short_masks, self.short_window)
            if short
            else (self.masks, self.window)
        )
        return [
            (mask, offset) for mask in masks for offset in range(window - len(mask) + 1)
        ]

    def by_length_sql(
        self, full: str | int, short: str | int, phrase: str | int
    ) -> str:
        """Build SQL that picks a value by `passage` length: a full window, at least a short window, or shorter."""
        return f"if(size(passage) = {self.window}, {full}, if(size(passage) >= {self.short_window}, {short}, {phrase}))"

    @staticmethod
    def places(mask: str) -> list[int]:
        return [pos for pos, bit in enumerate(mask) if bit == "1"]

    def seed_sql(self, mask: str, words: str, start: str | int) -> str:
        selected = ", ".join(
            f"get({words}, {start} + {pos})" for pos in self.places(mask)
        )
        return f"xxhash64({[*self.masks, *self.short_masks].index(mask)}, {selected})"


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return distinct overlapping windows: `doc_id`, `item_id`, 0-based `first_word`, `n_words` and `n_substituted`."""
    overlaps = _join_item_ids(
        _find_seed_overlaps(docs, benchmark, seeds).distinct(), benchmark, seeds
    )
    return overlaps.select(
        "key.doc_id", "item_id", "first_word", "n_words", "n_substituted"
    ).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matching `item_ids` and `overlap_words` count.

    `phrase_item_ids` lists the items that are too short for seed matching but appear verbatim in the text.
    """
    positions = F.transform(
        "windows",
        lambda w: F.sequence(w["first_word"], w["first_word"] + w["n_words"] - 1),
    )
    coverage = (
        _find_seed_overlaps(docs, benchmark, seeds)
        .groupBy("key")
        .agg(
            F.collect_set("item_set").alias("sets"),
            F.collect_set(F.struct("first_word", "n_words")).alias("windows"),
        )
        .select(
            "key",
            "sets",
            F.size(F.array_distinct(F.flatten(positions))).alias("n_covered"),
        )
        .select("key", "n_covered", F.explode("sets").alias("item_set"))
    )
    item_ids = F.collect_set("item_id").alias("items")
    matches = (
        _join_item_ids(coverage, benchmark, seeds)
        .groupBy("key", "n_covered")
        .agg(item_ids)
    )
    matches = matches.join(
        _find_exact_phrase_matches(docs, benchmark, seeds), "key", "full"
    )
    return lookup_join(
        docs.select(document_key()), F.col("key"), matches, "key"
    ).select(
        "key.doc_id",
        F.isnotnull("n_covered").alias("contaminated"),
        F.coalesce(F.sort_array("items"), F.array()).alias("item_ids"),
        F.coalesce("n_covered", F.lit(0)).cast("long").alias("overlap_words"),
        F.coalesce(F.sort_array("phrases"), F.array()).alias("phrase_item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of `docs` that do not overlap any benchmark item."""
    return join_by_document_key(
        docs,
        _find_seed_overlaps(docs, benchmark, seeds).select("key").distinct(),
        "left_anti",
    )


def _word_hashes() -> Column:
    return F.transform(
        extract_terms(text_or_empty()), lambda term: F.xxhash64(term)
    ).alias("words")


def _extract_passages(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the distinct sliding windows of words for each `item_id`, as `passage`."""
    return (
        benchmark.select(F.col("item_id").cast("long"), _word_hashes())
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(1, size(words) - {seeds.window - 1}))) AS first",
        )
        .select(
            "item_id", F.slice("words", F.col("first"), seeds.window).alias("passage")
        )
        .distinct()
    )


def _hash_item_sets(passages: DataFrame) -> DataFrame:
    """Hash the ids of the items containing each passage into `item_set`, so a shared preamble is searched for once."""
    return passages.groupBy("passage").agg(
        F.bit_xor(F.xxhash64("item_id")).alias("item_set")
    )


def _join_item_ids(
    overlaps: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Expand each row into one row per `item_id` in its `item_set`."""
    passages = _extract_passages(benchmark, seeds)
    members = lookup_join(
        passages, F.col("passage"), _hash_item_sets(passages), "passage"
    ).select("item_set", "item_id")
    return overlaps.join(members.distinct(), "item_set")


def _build_seed_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return every `seed` of each distinct `passage`, with its `offset` in the passage."""

    def seed_array_sql(placements: list[tuple[str, int]]) -> str:
        structs = ", ".join(
            f"struct({seeds.seed_sql(mask, 'passage', offset)} AS seed, {offset} AS offset)"
            for mask, offset in placements
        )
        return f"array({structs})"

    # A short item always has an intact seed among its first words. A phrase must match exactly, so one seed is enough.
    full = seeds.placements()
    short = seeds.placements(short=True)
    seeds_expr = seeds.by_length_sql(
        seed_array_sql(full), seed_array_sql(short), seed_array_sql(full[:1])
    )
    return _hash_item_sets(_extract_passages(benchmark, seeds)).selectExpr(
        "*", f"inline({seeds_expr})"
    )


def _apply_bloom_filter(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Keep probes whose `seed` is in `index`, plus a few false positives, using a Bloom filter sized for the index."""
    cell_bits = min(
        max((_CELLS_PER_SEED * index.count()).bit_length(), _ROW_BITS + 1),
        _MAX_CELL_BITS,
    )
    row = F.shiftrightunsigned("seed", 64 - cell_bits + _ROW_BITS)
    cell = (
        F.shiftrightunsigned("seed", 64 - cell_bits)
        .bitwiseAND(2**_ROW_BITS - 1)
        .cast("int")
    )
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {6 * k}) & 63))" for k in range(3)
        )
    )
    bloom_filter = (
        index.groupBy(row.alias("row"), cell.alias("cell"))
        .agg(F.bit_or(bits).alias("bits"))
        .groupBy("row")
        .agg(F.expr("map_from_entries(collect_list(struct(cell, bits))) AS filled"))
        .selectExpr(
            "row",
            f"transform(sequence(0, {2**_ROW_BITS - 1}), cell -> coalesce(filled[cell], 0)) AS cells",
        )
    )
    might_contain = (row == F.col("row")) & (
        F.get("cells", cell).bitwiseAND(bits) == bits
    )
    return probes.join(F.broadcast(bloom_filter), might_contain).drop("row", "cells")


def _with_passages(hits: DataFrame, index: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Join each hit to its candidate passages in `index`.

    Items generated from one template share seeds, so each would join to every text that uses the template. To avoid
    this blowup, the join key of a hot seed is extended with one group of the passage's words, once per group.
    """
    counts = index.groupBy("seed").count()
    hot_seeds = materialize(
        counts.filter(F.col("count") > seeds.max_passages_per_seed).select("seed")
    )
    if hot_seeds.isEmpty():
        return hits.join(index.hint("shuffle_hash"), "seed")

    hits = materialize(hits)
    keys = ["seed", "offset", "length"]
    entries = index.join(hot_seeds, "seed", "left_semi").withColumn(
        "length", F.size("passage")
    )
    groups = materialize(_group_word_positions(entries, keys, seeds))
    hot_index = entries.join(groups, keys).selectExpr(
        "*", "xxhash64(transform(places, p -> passage[p])) AS extension"
    )
    extension = "xxhash64(transform(places, p -> get(context, hit - offset - context_start + p))) AS extension"
    hot_matches = (
        hits.join(groups, "seed")
        .selectExpr("*", extension)
        .join(hot_index, [*keys, "places", "extension"])
    )
    regular_matches = hits.join(
        index.join(hot_seeds, "seed", "left_anti").hint("shuffle_hash"), "seed"
    )
    return regular_matches.unionByName(hot_matches.select(*regular_matches.columns))


def _group_word_positions(
    entries: DataFrame, keys: Sequence[str], seeds: SpacedSeeds
) -> DataFrame:
    """Split word positions into groups (`places`), one more than the allowed substitutions, so one is always intact.

    Positions are assigned round-robin in descending order of word cardinality, so that every group is selective.
    """
    n_groups = f"1 + {seeds.by_length_sql(seeds.max_substitutions, seeds.short_substitutions, 0)} AS n_groups"
    groups = "transform(sequence(0, n_groups - 1), number -> filter(ranked, (place, rank) -> rank % n_groups = number))"
    return (
        entries.selectExpr(*keys, n_groups, "posexplode(passage) AS (place, word)")
        .groupBy(*keys, "n_groups", "place")
        .agg(F.count_distinct("word").alias("variety"))
        .groupBy(*keys, "n_groups")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(variety, place)), false).place AS ranked"
            )
        )
        .selectExpr(*keys, f"explode({groups}) AS places")
    )


def _find_exact_phrase_matches(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return, per `key`, the ids of phrase-length items found in the text by exact hash match, as `phrases`."""
    phrases = benchmark.select(
        F.col("item_id").cast("long"), _word_hashes()
    ).withColumn("length", F.size("words"))
    phrases = phrases.filter(F.col("length").between(1, seeds.short_window - 1))
    phrases = materialize(
        phrases.selectExpr("item_id", "length", "xxhash64(words) AS seed")
    )
    lengths = [
        length for (length,) in collect_summary(phrases.select("length").distinct())
    ]
    hashes = [
        F.xxhash64(*[F.expr(f"get(words, hit + {pos})") for pos in range(length)])
        for length in lengths
    ]
    tokenized = docs.filter(F.lit(bool(lengths))).select(document_key(), _word_hashes())
    positions = tokenized.selectExpr("*", "explode(sequence(0, size(words))) AS hit")
    probes = positions.select(
        "key", F.explode(F.array(*hashes).cast("array<bigint>")).alias("seed")
    )
    matches = _apply_bloom_filter(probes, phrases).distinct().join(phrases, "seed")
    return matches.groupBy("key").agg(F.collect_set("item_id").alias("phrases"))


def _find_seed_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return overlapping windows, with one row per intact seed.

    The corpus is scanned once and its texts are never shuffled. Only seeds that pass the Bloom filter reach the join,
    each with the few context words needed for verification.
    """
    index = materialize(_build_seed_index(benchmark, seeds))
    has_short_items = not index.filter(
        seeds.by_length_sql("false", "true", "false")
    ).isEmpty()
    masks = [*seeds.masks, *seeds.short_masks] if has_short_items else seeds.masks
    probes = (
        docs.select(document_key(), _word_hashes())
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(0, size(words) - {min(map(len, masks))}))) AS hit",
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(seeds.seed_sql(m, 'words', 'hit') for m in masks)})) AS seed",
        )
    )
    max_offset = max(offset for _, offset in seeds.placements())
    hits = (
        _apply_bloom_filter(probes, index)
        .withColumn("context_start", F.greatest(F.col("hit") - max_offset, F.lit(0)))
        .withColumn(
            "context",
            F.slice("words", F.col("context_start") + 1, max_offset + seeds.window),
        )
        .select(
            "key",
            "seed",
            "hit",
            "context_start",
            "context",
            F.size("words").alias("doc_words"),
        )
    )

    mismatches = " + ".join(
        f"if(get(context, hit - offset - context_start + {pos}) != get(passage, {pos}), 1, 0)"
        for pos in range(seeds.window)
    )
    return (
        _with_passages(hits, index, seeds)
        .selectExpr(
            "*",
            "hit - offset AS first_word",
            "size(passage) AS n_words",
            f"{mismatches} AS n_substituted",
        )
        .filter("first_word >= 0 AND first_word + n_words <= doc_words")
        .filter(
            f"n_substituted <= {seeds.by_length_sql(seeds.max_substitutions, seeds.short_substitutions, 0)}"
        )
        .filter(
            f"n_words >= {min(seeds.short_window, len(seeds.masks[0]))} OR n_words = doc_words"
        )
        .select("key", "item_set", "first_word", "n_words", "n_substituted")
    )
