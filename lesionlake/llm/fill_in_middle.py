"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), which moves a random span of a text to its end.

Texts are split at unit boundaries. A unit is a word with its leading whitespace, or the text's trailing whitespace.
The `regex` library captures every repetition of a group, so a single full match of `(unit)*` yields the unit count
and both split offsets. Only those three numbers are computed in Python. Random draws, the transformation and its
inverse are Spark expressions, and no shuffle is needed.

Random draws are derived from the SHA-256 of the seed and `doc_id`, so duplicate rows and task retries produce the same
output. Null ids and null texts are treated as empty. Empty texts and texts containing a marker are left unchanged.
Equal split points give an empty middle. Texts are never truncated. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.llm.corpus import doc_id, text_or_empty
from lesionlake.llm.words import configure_python_workers

PLAIN, PSM, SPM = "plain", "psm", "spm"

_UNITS_PATTERN = regex.compile(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)*")
_UNIT_END_PATTERN = regex.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])|\Z")

# The regex engine uses about 200 bytes per repetition and fails after a few million. Texts with more characters
# than this are matched in chunks that end on a unit boundary, which yields the same offsets.
_CHUNK_CHARS = 2**20


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the FIM rate, segment order and marker tokens.

    Attributes:
        percent: the percentage of texts to transform.
        spm_percent: the percentage of transformed texts that start with the suffix; the rest start with the prefix.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self):
        has_nested_marker = any(a in b for a, b in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if has_nested_marker or any(
            a.endswith(b[:n]) for a, b in pairs for n in range(1, len(b))
        ):
            raise ValueError(
                "markers that contain or overlap each other cannot be told from the text beside them"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix_marker, self.suffix_marker, self.middle_marker


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM and return each row's `doc_id`, `n_units`, `form`, `output`, `prefix_chars` and `middle_chars`.

    `form` is 'plain', 'psm' (prefix, suffix, middle) or 'spm'. Both lengths are measured in code points and are null
    for plain texts. Other input columns are ignored.
    """
    configure_python_workers(docs.sparkSession)
    digest = F.sha2(F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id")), 256)
    draw_a, draw_b, fim_draw, order_draw = (
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )
    text = F.col("text")
    contains_marker = F.exists(
        F.lit(list(config.markers)), lambda marker: text.contains(marker)
    )
    form = (
        F.when(
            (fim_draw % 100 >= config.percent) | (text == "") | contains_marker, PLAIN
        )
        .when(order_draw % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )
    split_udf = F.arrow_udf(
        _choose_split_points, "n_units BIGINT, first INT, second INT"
    )
    splits = docs.select(doc_id(), text_or_empty()).withColumns(
        {"form": form, "cuts": split_udf(text, draw_a, draw_b)}
    )

    middle_start = F.col("cuts.first")
    middle_end = F.col("cuts.second")
    is_transformed = F.col("form") != PLAIN
    prefix = F.concat(F.lit(config.prefix_marker), F.left(text, middle_start))
    suffix = F.concat(F.lit(config.suffix_marker), F.substr(text, middle_end + 1))
    middle = F.concat(
        F.lit(config.middle_marker),
        F.substr(text, middle_start + 1, middle_end - middle_start),
    )
    output = (
        F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SPM, F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return splits.select(
        "doc_id",
        "cuts.n_units",
        "form",
        output.alias("output"),
        F.when(is_transformed, middle_start).cast("long").alias("prefix_chars"),
        F.when(is_transformed, middle_end - middle_start)
        .cast("long")
        .alias("middle_chars"),
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Invert `fill_in_middle`, reconstructing the original text from only its `output` and `form`."""
    prefix_marker, suffix_marker, middle_marker = config.markers

    def between(start_marker: str, end_marker: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_marker, 1), start_marker, -1
        )

    middle = F.substring_index(output, middle_marker, -1)
    return (
        F.when(
            form == PSM,
            F.concat(
                between(prefix_marker, suffix_marker),
                middle,
                between(suffix_marker, middle_marker),
            ),
        )
        .when(
            form == SPM,
            F.concat(
                between(prefix_marker, middle_marker),
                middle,
                between(suffix_marker, prefix_marker),
            ),
        )
        .otherwise(output)
    )


def find_unit_boundaries(text: str, chunk_chars: int = _CHUNK_CHARS) -> np.ndarray:
    """Return 0 followed by the end offset of each unit."""
    ends, start = [np.zeros(1, np.int32)], 0
    while start < len(text):
        stop = _UNIT_END_PATTERN.search(text, start + chunk_chars).end()
        ends.append(
            np.array(_UNITS_PATTERN.fullmatch(text, start, stop).ends(1), np.int32)
        )
        start = stop
    return np.concatenate(ends)


def _choose_split_points(
    texts: pa.Array, one_draws: pa.Array, other_draws: pa.Array
) -> pa.Array:
    splits = []
    for text, *draws in zip(
        texts.to_pylist(), one_draws.to_pylist(), other_draws.to_pylist()
    ):
        boundaries = find_unit_boundaries(text)
        splits.append(
            (
                len(boundaries) - 1,
                *sorted(boundaries[draw % len(boundaries)] for draw in draws),
            )
        )
    return pa.array(
        splits,
        pa.struct({"n_units": pa.int64(), "first": pa.int32(), "second": pa.int32()}),
    )
