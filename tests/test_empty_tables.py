"""Test that every job handles empty input tables."""

from __future__ import annotations

import pytest

from lesionlake.cli import discover_jobs
from lesionlake.columns import NUMERIC_COLUMNS
from lesionlake.sources.tables import SCHEMAS
from tests.tables import add_rows, read_table_rows


@pytest.fixture(scope="module")
def results(spark, tiny_dir, tmp_path_factory, run_ahead):
    tables = dict.fromkeys(SCHEMAS, ()) | {
        "checkpoint_layers": read_table_rows(tiny_dir, "checkpoint_layers")
    }
    data_dir = add_rows(tmp_path_factory.mktemp("empty"), **tables)
    return run_ahead(
        test_no_rows_in_gives_no_rows_out,
        lambda name: discover_jobs()[name](spark, data_dir).collect(),
    )


@pytest.mark.parametrize("name", discover_jobs())
def test_no_rows_in_gives_no_rows_out(request, results, name):
    assert len(results[request.node.name].result()) == (
        len(NUMERIC_COLUMNS) if name == "approx_train_medians" else 0
    )
