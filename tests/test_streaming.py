"""Tests that streaming results are independent of row order, batching, restarts and replays."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from lesionlake.execution import bucketed, create_local_dataframe
from lesionlake.operators.matching import prune_search_index, build_search_index
from lesionlake.session import ROCKSDB, STATE_STORE
from lesionlake.sinks.tables import AppendOnlyTable, KeyedTable
from lesionlake.sources.tables import read_table
from lesionlake.streaming import arrivals, arrivals_sql, monitoring, monitoring_sql
from tests import slow_pictures as slow
from tests.odd_tables import write_edge_case_tables
from tests.photos import INCOMPLETE_FRAMES, make_sample_photos, frame_rows
from tests.tables import add_rows, assert_matches_sql, final_plan, read_table_rows

STATIC_TABLES = ("photo_files", "split_rows", "checkpoint_layers")


@pytest.fixture(scope="module")
def odd_dir(spark, tiny_dir, tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("odd"),
        read_table_rows(tiny_dir, "checkpoint_layers"),
        seed=11,
    )


def crash_after(write_fn):
    def write_and_crash(*args):
        write_fn(*args)
        raise OSError("a crash that the test made up")

    return write_and_crash


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    [
        (arrivals.stream_record_intake, "lesion_records", arrivals_sql.RECORD_INTAKE),
        (arrivals.stream_photo_index, "photo_files", arrivals_sql.PHOTO_INDEX),
        (monitoring.stream_scoring, "feature_maps", monitoring_sql.VIEW_SCORES),
        (monitoring.stream_view_average, "view_scores", monitoring_sql.VIEW_AVERAGES),
        (
            monitoring.stream_threshold,
            "view_scores",
            monitoring_sql.CLEAN_VIEW_THRESHOLDS,
        ),
        (monitoring.stream_best_epoch, "trial_history", monitoring_sql.BEST_EPOCHS),
    ],
    ids=["records", "index", "scoring", "views", "threshold", "epochs"],
)
def test_stream_matches_sql_across_batches_and_crash_recovery(
    spark, odd_dir, tmp_path, monkeypatch, stream, table, sql
):
    rows = read_table_rows(odd_dir, table)
    output_dir = str(tmp_path / "out")
    random.Random(0).shuffle(rows)
    data_dir = add_rows(
        tmp_path,
        **{
            name: read_table_rows(odd_dir, name)
            for name in STATIC_TABLES
            if name != table
        },
    )
    assert_matches_sql(
        stream(spark, add_rows(data_dir, **{table: rows[0::3]}), output_dir),
        sql,
        data_dir,
    )

    add_rows(data_dir, **{table: rows[1::3]})
    if stream is not monitoring.stream_scoring:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(KeyedTable, "upsert", crash_after(KeyedTable.upsert))
            patch.setattr(
                AppendOnlyTable, "append", crash_after(AppendOnlyTable.append)
            )
            stream(spark, data_dir, output_dir)

    stream(spark, add_rows(data_dir, **{table: rows[2::3]}), output_dir)
    assert_matches_sql(stream(spark, data_dir, output_dir), sql, odd_dir)


def test_scoring_avoids_feature_shuffle_and_uses_rocksdb_state_store(
    spark, odd_dir, settings, monkeypatch, capsys
):
    metrics, original_stop = [], StreamingQuery.stop

    def report_and_stop(query):
        query.explain()
        metrics.extend(query.lastProgress.stateOperators[0].customMetrics)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", report_and_stop)
    settings({STATE_STORE: ROCKSDB})
    spark.conf.unset(STATE_STORE)
    monitoring.stream_scoring(spark, odd_dir)
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan and plan.count("Exchange") == 2 and "Sort" not in plan
    )
    assert "rocksdbSstFileSize" in metrics and spark.conf.get(STATE_STORE, None) is None


def test_prune_search_index_does_not_shuffle_bucketed_index(spark, odd_dir, capsys):
    tables_before = spark.catalog.listTables()
    with bucketed(
        build_search_index(read_table(spark, odd_dir, "photo_files")), "relative_path"
    ) as index_df:
        plan = final_plan(
            prune_search_index(read_table(spark, odd_dir, "lesion_records"), index_df),
            capsys,
        )
    assert (
        "Bucketed: true" in plan and plan.count("Exchange") == 1 and "Sort" not in plan
    )
    assert spark.catalog.listTables() == tables_before


def test_restarted_epoch_retracts_best_and_late_record_does_not_restore_it(
    spark, tmp_path
):
    def process_batch(*log_records: tuple) -> list:
        rows = [
            {
                "log_id": log_id,
                "trial_id": 7,
                "epoch": epoch,
                "val_auc": auc,
                "logged_at": datetime(2024, 3, day),
            }
            for log_id, epoch, auc, day in log_records
        ]
        return monitoring.stream_best_epoch(
            spark, add_rows(tmp_path, trial_history=rows), f"{tmp_path}/out"
        ).collect()

    assert process_batch((1, 1, 0.7, 1), (2, 2, 0.9, 2), (3, 5, 0.7, 3)) == [
        (7, 3, 5, 2, 0.9, 1)
    ]
    restarts = [(log_id, 2, 0.95, 4) for log_id in range(10, 25_000)]
    assert process_batch((25_000, 2, float("nan"), 4), *restarts) == [
        (7, 3, 5, 1, 0.7, 2)
    ]
    assert process_batch((25_001, 2, 0.99, 3)) == [(7, 3, 5, 1, 0.7, 2)]


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="view_scores"):
        monitoring.stream_threshold(spark, str(tmp_path))


def test_streamed_frames_are_cropped_exactly_once(spark, tmp_path):
    photos = make_sample_photos()
    output_dir = str(tmp_path / "out")
    frames = [*frame_rows(photos), *INCOMPLETE_FRAMES]
    arrivals.stream_image_prepare(
        spark, add_rows(tmp_path, photo_frames=frames[::2]), output_dir
    )
    crops_df = arrivals.stream_image_prepare(
        spark, add_rows(tmp_path, photo_frames=frames[1::2]), output_dir
    )

    expected = {frame[0]: (False, *[None] * 6) for frame in INCOMPLETE_FRAMES}
    for example_id, photo in photos.items():
        box, pixels = slow.crop(photo, "tight")
        expected[example_id] = (
            True,
            *box,
            hashlib.sha256(pixels.tobytes()).hexdigest(),
        )
    assert sorted(crops_df.collect()) == [
        (example_id, *crop) for example_id, crop in sorted(expected.items())
    ]


def test_keyed_table_upsert_is_correct_across_snapshots_and_partial_writes(
    spark, tmp_path
):
    schema, rng, expected = "key INT, version INT, value INT", random.Random(0), {}
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["version"], max_changes=2
    )
    assert table.read().isEmpty()
    for batch_id in range(8):
        rows = [(key, rng.randrange(4), batch_id) for key in rng.sample(range(8), 4)]
        uncommitted_dir = tmp_path / f"{batch_id + 1:012d}-changes"
        uncommitted_dir.mkdir()
        (uncommitted_dir / "part-0.parquet").write_text(
            "half a file, made up for the test"
        )
        table.upsert(create_local_dataframe(spark, rows, schema))
        expected |= {row[0]: max(row, expected.get(row[0], row)) for row in rows}
        assert sorted(table.read().collect()) == sorted(expected.values())
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2
