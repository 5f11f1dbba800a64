"""Check job results against their reference SQL queries run in DuckDB."""

import pytest

from airtally.plans import catalog
from airtally.reports.rotation import compute_rotation_intervals
from airtally.sources.tables import Tables
from tests.compare import assert_matches_sql


def test_rotation_intervals_match_sql_for_hot_keys(spark, any_dir):
    intervals_df = compute_rotation_intervals(
        Tables(spark, any_dir).archive.read(), busy_above=3
    )
    assert_matches_sql(intervals_df, catalog.sql("song_rotation_intervals"), any_dir)


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stored_counts"):
        catalog.jobs()["least_played_preview"](spark, str(tmp_path))
