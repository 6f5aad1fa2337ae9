"""Test backlog reports on edge cases that rarely occur in the generated datasets."""

from datetime import datetime

from lakeferry.monitoring.queries import source_watermarks
from tests.support import write_tables
from tests.test_failures import make_pending_tables


def test_waiting_since_uses_earliest_log_row_even_without_matching_config(
    spark, tmp_path
):
    tables = make_pending_tables([("a", "1", "5")])
    (log_row,) = tables["file_log"]
    earlier = datetime(2024, 3, 1)
    later = datetime(2024, 3, 2)
    tables["file_log"] = [
        log_row | {"pattern_name": None, "received_at": earlier},
        log_row | {"received_at": later},
    ]

    (watermark,) = source_watermarks(spark, write_tables(tmp_path, tables)).collect()

    assert (watermark.waiting_files, watermark.waiting_since) == (1, earlier)
