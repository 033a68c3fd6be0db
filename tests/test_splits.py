"""Tests for patient-level train/val/test splits and their output files."""

from __future__ import annotations

import csv
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lesionlake.columns import CATEGORICAL_COLUMNS
from lesionlake.operators.splitting import split_by_group, split_by_hash
from lesionlake.plans import intake_sql, splits
from lesionlake.streaming import arrivals_sql
from tests.odd_tables import write_edge_case_tables
from tests.tables import index_by_key, run_sql, read_output_text


def patients_per_split(rows) -> Counter:
    patient_splits = {(row["record_id"], row["split"]) for row in rows}
    assert len(patient_splits) == len(
        {patient for patient, _ in patient_splits}
    ), "a patient spans splits"
    return Counter(split for _, split in patient_splits)


def make_sheet(spark, n_patients: int):
    return spark.range(3 * n_patients).withColumn(
        "record_id", F.expr(f"concat('p', id % {n_patients})")
    )


@pytest.mark.parametrize(
    ("n_patients", "train", "val", "test"),
    [(0, 0, 0, 0), (1, 0, 0, 1), (4, 2, 1, 1), (10, 7, 1, 2), (9001, 6300, 1350, 1351)],
)
def test_patient_counts_are_exact(spark, n_patients, train, val, test):
    rows = split_by_group(make_sheet(spark, n_patients)).collect()
    assert patients_per_split(rows) == Counter(train=train, val=val, test=test)


def test_group_split_depends_on_seed_but_not_partitioning(spark):
    df = make_sheet(spark, 200)
    assert index_by_key(split_by_group(df), "id") == index_by_key(
        split_by_group(df.repartition(5)), "id"
    )
    assert index_by_key(split_by_group(df), "id") != index_by_key(
        split_by_group(df, seed=1), "id"
    )


def test_hash_split_assignments_are_stable_as_data_grows(spark):
    subset_rows, all_rows = (
        split_by_hash(make_sheet(spark, n).select("record_id")).collect()
        for n in (100, 20_000)
    )
    assert set(subset_rows) <= set(all_rows)
    assert patients_per_split(all_rows) == pytest.approx(
        {"train": 14_000, "val": 3000, "test": 3000}, abs=200
    )


def test_group_split_reports_split_sizes(spark, small_dir, tmp_path):
    rows = splits.group_split(spark, small_dir, str(tmp_path)).collect()
    assert (
        len(rows)
        == run_sql(
            "FROM lesion_records WHERE record_id IS NOT NULL", small_dir
        ).num_rows
    )
    for split, n_patients in patients_per_split(rows).items():
        assert (
            f"{split},{sum(row.split == split for row in rows)},{n_patients}\n"
            in read_output_text(tmp_path)
        )


def test_prepare_splits_produces_expected_rows_and_files(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, [])
    output_dir = tmp_path / "out"
    splits.prepare_splits(spark, data_dir, str(output_dir))
    prepared_rows = index_by_key(
        splits.prepare_splits(spark, data_dir, str(output_dir)), "row_id"
    )

    intake_rows = index_by_key(
        run_sql(arrivals_sql.RECORD_INTAKE, data_dir).to_pylist(), "row_id"
    )
    accepted = {
        i: (row["label"], row["image_path"])
        for i, row in intake_rows.items()
        if row["status"] == "accepted"
    }
    assert {
        i: (row["label"], row["image_path"]) for i, row in prepared_rows.items()
    } == accepted
    patient_counts = patients_per_split(prepared_rows.values())
    assert patient_counts["train"] == patient_counts.total() * 7 // 10

    typed_rows = index_by_key(
        run_sql(intake_sql.COERCE_METADATA, data_dir).to_pylist(), "row_id"
    )
    for column in ("age", "length_mm", "width_mm"):
        non_null_values = {
            i: typed_rows[i][column]
            for i in prepared_rows
            if typed_rows[i][column] is not None
        }
        train_median = statistics.median(
            value
            for i, value in non_null_values.items()
            if prepared_rows[i]["split"] == "train"
        )
        assert all(
            row[column] == non_null_values.get(i, train_median)
            for i, row in prepared_rows.items()
        )
    assert {row["distance"] for row in prepared_rows.values()} == {None}

    csv_rows = []
    for path in (output_dir / "splits").rglob("*.csv"):
        with path.open(newline="") as file:
            csv_rows += [
                csv_row | {"folder_name": path.parent.name}
                for csv_row in csv.DictReader(file)
            ]
    assert sorted(int(csv_row["row_id"]) for csv_row in csv_rows) == sorted(
        prepared_rows
    )
    for csv_row in csv_rows:
        row = typed_rows[int(csv_row["row_id"])] | prepared_rows[int(csv_row["row_id"])]
        assert (
            "distance" not in csv_row
            and csv_row["folder_name"] == f"split={row['split']}"
        )
        assert int(csv_row["label_encoded"]) == row["label"]
        assert all(
            csv_row[column] == row[column]
            for column in ("image_path", "record_id", *CATEGORICAL_COLUMNS)
        )
    positives_by_status = Counter(
        row["status"] for row in intake_rows.values() if row["label"] == 1
    )
    n_accepted = positives_by_status["accepted"]
    assert (
        f"1,{n_accepted + positives_by_status['no_photo']},{n_accepted}"
        in read_output_text(output_dir / "label_counts")
    )
    assert f"all,{len(prepared_rows)},1,{n_accepted}," in read_output_text(
        output_dir / "class_shares"
    )
