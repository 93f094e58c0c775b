"""Watched-folder batch queries against their DuckDB statements of the expected results."""

from __future__ import annotations

import pytest

from tallyrank.plans import spool, streams
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    ("late_file_report", spool.late_file_report, spool.LATE_FILE_REPORT_SQL),
    ("arrival_lag_by_writer", spool.arrival_lag_by_writer, spool.ARRIVAL_LAG_BY_WRITER_SQL),
    ("arrival_volume_hourly", spool.arrival_volume_hourly, spool.ARRIVAL_VOLUME_HOURLY_SQL),
    ("spool_integrity_check", spool.spool_integrity_check, spool.SPOOL_INTEGRITY_CHECK_SQL),
    ("writer_province_counts", spool.writer_province_counts, spool.WRITER_PROVINCE_COUNTS_SQL),
    ("merge_counts", spool.merge_counts, spool.MERGE_COUNTS_SQL),
    ("tumbling_written_counts", spool.tumbling_written_counts, spool.TUMBLING_WRITTEN_COUNTS_SQL),
    ("late_lines_by_key", spool.late_lines_by_key, spool.LATE_LINES_BY_KEY_SQL),
    ("writer_daily_volume", spool.writer_daily_volume, spool.WRITER_DAILY_VOLUME_SQL),
    ("event_time_window_counts", streams.event_time_window_counts,
     streams.EVENT_TIME_WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same_rows(query(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("cut", ["2026-03-01 00:00:00", "2026-03-15 12:00:00", "2026-04-05 00:00:00"])
def test_merge_counts_does_not_depend_on_the_cut(spark, cut):
    import datetime as dt

    base = data_dir("sf0.001")
    when = dt.datetime.fromisoformat(cut)
    assert_same_rows(spool.merge_counts(spark, base, cut=when), duck_for(base), spool.MERGE_COUNTS_SQL)
