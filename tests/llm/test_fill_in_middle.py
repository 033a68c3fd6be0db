from __future__ import annotations

import hashlib
import random
import re
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lesionlake.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    restore_text,
    find_unit_boundaries,
)
from lesionlake.llm.queries import infilling_report
from lesionlake.llm.queries_sql import INFILLING_DIGESTS
from tests.llm.texts import (
    assert_matches_text_sql,
    documents,
    sorted_rows,
    with_edge_case_rows,
)

UNIT_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def reference_infilling(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERN, text)
    digest = hashlib.sha256(
        f"42:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hashes[2] % 100 >= 50:
        return doc_id, len(units), "plain", text, None, None
    middle_start, middle_end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if hashes[3] % 100 < 80
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, len(units), form, f"{context}<M>{middle}", len(prefix), len(middle)


@pytest.fixture(scope="module")
def rows():
    parts = [*"ab<>PSM  \n\t\x0b\x1c\u00a0\u2028é\U0001f600", "<P", "M>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    return with_edge_case_rows(
        [
            *texts,
            *[f"holds {marker} already" for marker in InfillingConfig().markers * 5],
        ]
    )


def test_outputs_match_reference_and_round_trip(spark, rows):
    result_df = fill_in_middle(documents(spark, rows))
    actual = result_df.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"))
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (*reference_infilling(*row), row[1] or "") for row in rows
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"} and any(
        row.middle_chars == 0 for row in actual
    )


def test_supports_custom_markers_and_rates(spark, rows):
    config = InfillingConfig(7, 100, 0, "<fim_prefix>", "<fim_suffix>", "<fim_middle>")
    result_df = fill_in_middle(documents(spark, rows), config)
    actual = result_df.select(
        "form", restore_text(F.col("output"), F.col("form"), config)
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        ("psm" if text else "plain", text or "") for _, text in rows
    )


def test_handles_text_with_millions_of_units(spark):
    doc_id = next(
        doc_id for doc_id in range(10) if reference_infilling(doc_id, "a")[2] == "spm"
    )
    row = (doc_id, "é b\n" * 2_000_000 + " " * 2_000_000)
    assert fill_in_middle(documents(spark, [row])).collect() == [
        reference_infilling(*row)
    ]


@given(st.text("a \n\u00a0", max_size=20), st.integers(1, 25))
def test_unit_boundaries_are_independent_of_chunk_size(text, chunk_size):
    assert find_unit_boundaries(text, chunk_size).tolist() == list(
        accumulate(map(len, re.findall(UNIT_PATTERN, text)), initial=0)
    )


@pytest.mark.parametrize("marker", ["", "<S>", "S", "##", "><"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="markers"):
        InfillingConfig(prefix_marker=marker)


def test_infilling_report_matches_sql(spark, small_dir):
    assert_matches_text_sql(
        infilling_report(spark, small_dir), INFILLING_DIGESTS, small_dir
    )
