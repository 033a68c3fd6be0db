"""Column expressions that locate and replace regex matches in text, running entirely in the JVM.

A span is a struct of `start`, `end`, `kind` and `value`. Offsets are zero-based in code points, and `end` is exclusive.
Spark scans a string from the start on every `substring` call, so slices are taken from a fixed-width encoding instead.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches consecutive letters and digits in any script.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if it is referenced repeatedly or inside lambdas."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def span(start: Column, end: Column, kind: Column, value: Column) -> Column:
    return F.struct(
        start.alias("start"), end.alias("end"), kind.alias("kind"), value.alias("value")
    )


@dataclass(frozen=True)
class RegexDetector:
    """Finds the leftmost non-overlapping matches of a Java regex, optionally filtered by the `accepts` predicate.

    Each span covers capture group `group`, which must end where the match ends. The pattern must not match empty text.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    group: int = 0

    def find(self, text: Column) -> Column:
        pattern = F.lit(self.pattern)

        def build_spans(matches: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            offset_deltas = F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
            values = (
                F.regexp_extract_all(text, pattern, self.group)
                if self.group
                else matches
            )
            spans = F.zip_with(
                prefix_scan(offset_deltas, operator.add),
                values,
                lambda end, value: span(
                    end - F.length(value), end, F.lit(self.kind), value
                ),
            )
            return F.when(F.size(matches) > 0, spans).otherwise(F.array())

        candidates = let(F.regexp_extract_all(text, pattern, 0), build_spans)
        return (
            F.filter(candidates, lambda s: self.accepts(s["value"]))
            if self.accepts
            else candidates
        )


def find_spans(text: Column, detectors: Sequence[RegexDetector]) -> Column:
    """Concatenate the spans found by each detector, in detector order."""
    return F.concat(*[detector.find(text) for detector in detectors])


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array. `combine` must be associative with identity 0.

    Appending to an array copies it, so the scan runs in blocks, each seeded with the result of the preceding blocks.
    """

    def scan(array: Column, seed: Column) -> Column:
        return F.aggregate(
            array,
            F.array(seed),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(array, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        seeds = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                seeds,
                lambda block, seed: F.slice(scan(block, seed), 2, _SCAN_BLOCK_SIZE),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def encode_fixed_width(text: Column) -> Column:
    return F.encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the range [`start`, `end`) of an `encode_fixed_width` value. The result is empty if `end` <= `start`."""
    # The decoder strips one leading byte-order mark (BOM), so prepend one to preserve any BOM in the text itself.
    with_bom = F.concat(
        F.lit(codecs.BOM_UTF32_BE),
        F.substring(encoded, 4 * start + 1, 4 * (end - start)),
    )
    return F.decode(with_bom, "UTF-32")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its `value`. Overlapping spans are merged and use the first span's value."""

    def rebuild_text(encoded: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(current_span: Column, idx: Column) -> Column:
            preceding_text = slice_fixed_width(
                encoded, max_ends[idx], current_span["start"]
            )
            return F.when(
                current_span["start"] >= max_ends[idx],
                F.concat(preceding_text, current_span["value"]),
            )

        trailing_text = slice_fixed_width(
            encoded, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), trailing_text
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        return let(
            encode_fixed_width(text),
            lambda encoded: let(
                max_ends, lambda ends: rebuild_text(encoded, sorted_spans, ends)
            ),
        )

    return let(
        F.sort_array(spans),
        lambda sorted_spans: F.when(
            F.size(sorted_spans) > 0, replace_sorted_spans(sorted_spans)
        ).otherwise(text),
    )


def describe(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
