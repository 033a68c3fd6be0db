"""End-to-end tests for the five-stage corpus pipeline."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from lesionlake.llm import queries
from lesionlake.llm.corpus import SCHEMAS, read_table
from lesionlake.workspace import write_and_reload
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sorted_rows,
    make_text,
    tokenizer,
    write_tables,
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # The toxic word, name, email address and API key are synthetic.
    clean = [
        *((n, make_text(n, 60)) for n in range(100)),
        *enumerate(EDGE_CASE_TEXTS[5:], 100),
        (110, ""),
        (111, None),
    ]
    clean += [
        (None, make_text(900, 60)),
        (1, make_text(901, 60)),
        (112, make_text(902, 30_000)),
    ]
    clean += [(n, f"write to {make_text(n, 60)} today") for n in range(120, 130)]
    toxic = [(n, f"{make_text(n, 60)} vexwort") for n in range(200, 230)]
    duplicates = [
        (300, make_text(0, 60)),
        (301, make_text(1, 60) + " more"),
        (2, make_text(2, 60)),
    ]
    contaminated, sensitive = [(400, f"{make_text(400, 40)} {make_text(999, 20)}")], [
        (500, "write to q@h.example today, Zyxa")
    ]
    sensitive += [(501, "use api_key = q7Rz2LmW9vXc today")]
    labels = [
        (doc_id, 1, int(doc_id >= 200)) for doc_id in (*range(90), *range(200, 225))
    ]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(0, make_text(999, 20))]
    )

    rows = [
        (*row, None, None, len(row[1] or ""))
        for row in clean + toxic + duplicates + contaminated + sensitive
    ]
    docs = original = documents(spark, rows, SCHEMAS["documents"])
    redacted = [
        (500, "write to [EMAIL] today, [REDACTED]"),
        (501, "use api_key = [SECRET] today"),
    ]
    expected_by_stage = [
        clean + duplicates + contaminated + sensitive,
        clean + contaminated + sensitive,
        clean + sensitive,
        clean + redacted,
    ]
    for (stage_name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = write_and_reload(
            stage(spark, docs, data_dir), f"{tmp_path}/{stage_name}"
        )
        actual = docs.select("doc_id", "text", "n_chars").collect()
        assert sorted_rows(actual) == sorted_rows(
            (*row, len(row[1] or "")) for row in expected
        )
        assert_columns_preserved(docs, original)

    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in expected_by_stage[-1]
    }
    decoded = "".join(tokenizer().decode(row.input_ids) for row in sequences)
    assert "write to [EMAIL] today" in decoded and not re.search(
        "vexwort|@|q7Rz", decoded
    )


def test_pipeline_packs_most_input_documents(spark, tiny_dir):
    doc_ids = {
        doc_id
        for row in corpus_pipeline.run_pipeline(spark, tiny_dir).collect()
        for doc_id in row.doc_ids
    }
    assert 0.7 < len(doc_ids) / read_table(spark, tiny_dir, "documents").count() < 1
