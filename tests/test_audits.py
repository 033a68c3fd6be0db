"""Tests for row audits of exported splits and for leakage between splits. All input files are synthetic."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from lesionlake.plans import audits_sql, intake
from lesionlake.plans.audits import audit_split_rows, split_leakage
from lesionlake.plans.folders import scan_photo_folder
from tests.tables import assert_matches_sql


def test_audit_loaded_status_matches_loader_output(spark, small_dir):
    columns = ("file_path", "split", "raw_path", "photo_path")
    loaded_counts = Counter(
        intake.load_split_files(spark, small_dir).select(*columns).collect()
    )
    audited_df = (
        audit_split_rows(spark, small_dir).where("status = 'loaded'").select(*columns)
    )
    assert loaded_counts and Counter(audited_df.collect()) == loaded_counts


def test_split_leakage_matches_all_pairs_sql(spark, small_dir):
    assert_matches_sql(
        split_leakage(spark, small_dir), audits_sql.SPLIT_LEAKAGE, small_dir
    )
