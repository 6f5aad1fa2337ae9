"""Test audit and report queries on small datasets against manually computed results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from lakeferry.audits import queries as audits
from lakeferry.monitoring import queries as reports
from tests.support import write_tables

OK, FAILED = "SUCCESS", "FAILED"


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


def at_hour(hour: int) -> datetime:
    return datetime(2024, 3, 1, hour)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that asserts a query's rows on `tables`, ignoring order but counting duplicates.

    All columns are compared unless `columns` selects a subset.
    """

    def assert_query_result(
        query, tables: dict[str, list[dict]], *expected: tuple, columns: str = "*"
    ) -> None:
        result_df = query(spark, write_tables(tmp_path, tables)).select(columns.split())
        assert Counter(map(tuple, result_df.collect())) == Counter(expected)

    return assert_query_result


def test_reconcile_counts_derives_status_from_non_deleted_rows(expect):
    published = [
        ("1", "0"),
        ("1", "1"),
        ("2", None),
        ("4", "0"),
        ("4", "1 "),
        (None, "0"),
    ]
    target = [("1", "0"), ("3", "0"), ("4", "0"), (None, "0"), (None, "0")]
    expect(
        audits.reconcile_counts,
        {
            "pub_visits": rows("batch_id del_flg", *published),
            "tgt_visits": rows("batch_id del_flg", *target),
        },
        ("visits", None, "1", 2, 1, 1, 1, "MATCH"),
        ("visits", None, "2", 1, 0, 1, 0, "NOT_LOADED"),
        ("visits", None, "3", 0, 1, 0, 1, "NOT_PUBLISHED"),
        ("visits", None, "4", 2, 1, 2, 1, "SHORT"),
        ("visits", None, None, 1, 2, 1, 2, "SURPLUS"),
    )


def test_reconcile_rows_reports_changed_rows_per_side_and_duplicates_once(expect):
    columns = "shipment_id lot_number del_flg"
    tables = {
        "pub_shipments": rows(
            columns, (1, None, None), (2, None, None), (3, "x", "0"), (4, "x", "1")
        ),
        "tgt_shipments": rows(
            columns, (1, None, None), (2, "", None), (3, "x", "0"), (3, "x", "0")
        ),
    }
    differences = [(2, None, 1, 0), (2, "", 0, 1), (3, "x", 1, 2)]
    expect(
        audits.reconcile_rows,
        tables,
        *differences,
        columns="shipment_id lot_number published_copies target_copies",
    )


def test_reconcile_columns_only_compares_keys_unique_on_both_sides(expect):
    columns = "shipment_id quantity"
    lineage = {"data_src_nm": "a", "batch_id": "1", "file_id": 1, "line_no": 1}
    tables = {
        "pub_shipments": rows(
            columns, (1, 5), (2, 5), (3, 5), (4, 5), (4, 5), (None, 5), **lineage
        ),
        "tgt_shipments": rows(
            columns, (1, 5), (2, 6), (3, None), (4, 9), (None, 9), **lineage
        ),
    }
    matching_columns = "account_id product_code ship_date net_amount lot_number del_flg published_at".split()
    expect(
        audits.reconcile_columns,
        tables,
        ("a", "quantity", 3, 2, 1),
        *(("a", name, 3, 0, 0) for name in matching_columns),
    )


def test_full_load_changes_detects_inserts_updates_and_deletes(expect):
    columns = "data_src_nm account_id segments"
    feed = {
        "source_table": "pub_accounts",
        "target_table": "tgt_accounts",
        "data_load_flag": "A",
        "del_flg": "N",
    }
    load_modes = [("A", "a", "Y"), ("B", "b", "N")]
    tables = {
        "replicate_map": rows(
            "source_system partition_column truncate_load_flag", *load_modes, **feed
        ),
        "pub_accounts": rows(
            columns,
            ("a", 1, []),
            ("a", 2, ["x", "y"]),
            ("a", None, [None]),
            ("b", 9, []),
        ),
        "tgt_accounts": rows(
            columns, ("a", 3, []), ("a", 2, ["y", "x"]), ("a", None, [None])
        ),
    }
    changes = [
        ("a", 1, "INSERT", 1, 0),
        ("a", 2, "UPDATE", 1, 1),
        ("a", 3, "DELETE", 0, 1),
    ]
    expect(audits.full_load_changes, tables, *changes)


def test_incomplete_files_only_reports_replicated_files(expect):
    log_entries = [(1, " SUCCESS "), (1, OK), (2, OK), (3, "success"), (4, OK)]
    tables = {
        "ingestion_log": rows("file_id target_status", *log_entries, batch_id="1"),
        "pub_accounts": rows(
            "file_id del_flg", (1, "0"), (1, "0"), (3, "0"), (4, "1"), batch_id="1"
        ),
        "tgt_accounts": rows("file_id del_flg", (1, "0"), (2, None), batch_id="1"),
    }
    expect(
        audits.incomplete_files,
        tables,
        (1, "1", "accounts", 2, 1, 1),
        (2, "1", "accounts", 0, 1, -1),
    )


def test_rows_are_late_only_after_the_last_successful_load(expect):
    feed = {
        "source_system": "A",
        "source_table": "pub_shipments",
        "target_table": "tgt_shipments",
    }
    load_results = [
        ("1", OK, at_hour(1)),
        ("1", OK, at_hour(3)),
        ("1", FAILED, at_hour(9)),
    ]
    published = [
        ("1", at_hour(2)),
        ("1", at_hour(3)),
        ("1", at_hour(4)),
        ("1", None),
        ("2", at_hour(9)),
    ]
    mapping = rows(
        "partition_column data_load_flag truncate_load_flag del_flg",
        ("a", "A", "N", "N"),
        **feed,
    )
    tables = {
        "replicate_map": mapping,
        "load_results": rows(
            "batch_id status finished_at",
            *load_results,
            source_system="A",
            target_table="tgt_shipments",
        ),
        "pub_shipments": rows("batch_id published_at", *published, data_src_nm="a"),
    }
    expect(audits.late_rows, tables, ("A", "1", "a", at_hour(3), 4, 1, at_hour(4)))


def test_surviving_deleted_keys_uses_delete_flag_from_latest_batch(expect):
    published = [
        (1, "1", "0"),
        (1, "2", "1"),
        (2, "1", "1"),
        (2, "2", "0"),
        (3, "2", "1"),
        (4, "2", "1"),
    ]
    target = [
        (1, "0", Decimal(2)),
        (1, None, Decimal(3)),
        (1, "1", Decimal(9)),
        (2, "0", None),
        (3, "0", None),
    ]
    tables = {
        "pub_shipments": rows(
            "shipment_id batch_id del_flg", *published, data_src_nm="a", line_no=1
        ),
        "tgt_shipments": rows(
            "shipment_id del_flg net_amount", *target, data_src_nm="a", line_no=1
        ),
    }
    expect(
        audits.surviving_deleted_keys,
        tables,
        ("a", 1, 1, "2", 2, 5, True),
        ("a", 3, 1, "2", 1, None, False),
    )


def test_orphan_accounts_reports_missing_accounts_referenced_by_non_deleted_facts(
    expect,
):
    columns = "account_id batch_id del_flg"
    tables = {
        "tgt_shipments": rows(
            columns,
            (1, "3", "0"),
            (1, "3", "0"),
            (3, "1", "1"),
            (4, "1", "0"),
            (None, "1", "0"),
        ),
        "tgt_visits": rows(columns, (1, "2", None), (2, None, "0")),
        "tgt_accounts": rows(columns, (4, "1", "1")),
        "pub_accounts": rows(columns, (1, "1", "0"), (1, "1", "0")),
    }
    expect(audits.orphan_accounts, tables, (1, 2, 1, "2", True), (2, 0, 1, None, False))


def test_ingestion_log_is_compared_with_latest_run_per_file(expect):
    load_results = [
        (1, 1, FAILED),
        (1, 2, OK),
        (2, 2, OK),
        (2, 2, FAILED),
        (3, 2, OK),
        (4, 2, OK),
    ]
    log_entries = [
        (1, "A", "SUCCESS "),
        (2, "A", OK),
        (3, "A", OK),
        (3, "A", None),
        (4, "a", OK),
    ]
    tables = {
        "load_results": rows(
            "file_id run_id status", *load_results, source_system="A", batch_id="1"
        ),
        "ingestion_log": rows(
            "file_id data_source target_status", *log_entries, batch_id="1"
        ),
    }
    expect(
        audits.journal_outcome_conflicts,
        tables,
        ("A", "1", 2, 2, FAILED, "FALSE_SUCCESS", 1),
        ("A", "1", 3, 2, OK, "LOST_UPDATE", 2),
        ("A", "1", 4, 2, OK, "UNMATCHED", 0),
    )


def test_redelivered_files_detects_same_name_with_different_file_id(expect):
    files = [
        (1, "a.csv", "1", at_hour(1)),
        (2, " A.CSV\t", "2", at_hour(2)),
        (3, "é", "1", None),
        (4, "É", "1", None),
    ]
    tables = {
        "file_log": rows(
            "file_id file_name parent_batch_id received_at",
            *files * 2,
            source_system="A",
        ),
        "ingestion_log": rows("file_id batch_id", (1, "1"), (2, "1"), target_status=OK),
    }
    expect(
        reports.redelivered_files,
        tables,
        ("A", "a.csv", 2, 2, 1, at_hour(1), at_hour(2)),
    )


def test_missing_deliveries_checks_active_objects_against_batches_from_all_sources(
    expect,
):
    files = [("B", "X", "1"), ("A", "X", "2"), ("A", "x", "3")]
    tables = {
        "load_config": rows(
            "source_object_name active_flag", ("X", "A"), ("Y", "a"), source_system="A"
        ),
        "file_log": rows("source_system pattern_name parent_batch_id", *files),
    }
    expect(
        reports.missing_deliveries, tables, ("A", "X", "1", None), ("A", "X", "3", "2")
    )


def make_files_at_every_stage() -> dict[str, list[dict]]:
    files = [
        (0, None, "X"),
        (1, "2", "X"),
        *((file_id, "1", "X") for file_id in (2, 3, 4, 6)),
        (5, "1", "Y"),
    ]
    log_entries = [
        (2, "SUCCESS ", OK, None),
        (3, OK, FAILED, None),
        (4, OK, " SUCCESS", OK),
        (5, OK, OK, None),
    ]
    log_entries += [(6, OK, OK, OK), (6, OK, OK, FAILED)]
    return {
        "file_log": rows(
            "file_id parent_batch_id pattern_name", *files, source_system="A"
        ),
        "ingestion_log": rows(
            "file_id published_status curated_status target_status",
            *log_entries,
            batch_id="1",
        ),
        "load_config": rows(
            "source_system source_object_name active_flag", ("A", "X", "A")
        ),
    }


def test_skipped_file_reasons_returns_first_matching_reason(expect):
    reasons = "NO_SCOPE NOT_JOURNALLED NOT_PUBLISHED NOT_CURATED REPLICATED NO_ACTIVE_CONFIG PENDING".split()
    expect(
        reports.skipped_file_reasons,
        make_files_at_every_stage(),
        *enumerate(reasons),
        columns="file_id reason",
    )


def test_batch_progress_counts_file_in_each_stage_reached_by_any_log_entry(expect):
    expect(
        reports.batch_progress,
        make_files_at_every_stage(),
        ("BATCH", "A", "1", 5, 5, 4, 4, 2, 1),
        ("BATCH", "A", "2", 1, 0, 0, 0, 0, 0),
        ("SOURCE", "A", None, 6, 5, 4, 4, 2, 1),
        ("ALL", None, None, 6, 5, 4, 4, 2, 1),
    )


def test_batch_volume_anomalies_includes_empty_batches_in_median(expect):
    row_counts = Counter(
        {("a", "1"): 1, ("a", "2"): 3, ("a", "3"): 7, ("b", "4"): 1, ("a", None): 9}
    )
    expect(
        reports.batch_volume_anomalies,
        {"pub_shipments": rows("data_src_nm batch_id", *row_counts.elements())},
        ("a", "1", 1, 2.0, 0.5, "NORMAL"),
        ("a", "2", 3, 2.0, 1.5, "NORMAL"),
        ("a", "3", 7, 2.0, 3.5, "HIGH"),
        ("a", "4", 0, 2.0, 0.0, "LOW"),
        *(
            ("b", batch_id, row_counts["b", batch_id], 0.0, None, "SPARSE")
            for batch_id in "1234"
        ),
    )


def make_two_file_runs() -> dict[str, list[dict]]:
    load_results = [
        (1, 10, FAILED),
        (2, 10, FAILED),
        (2, 20, FAILED),
        (4, 10, OK),
        (4, 20, FAILED),
        (5, 20, FAILED),
    ]
    timestamped_results = [(*result, at_hour(result[0])) for result in load_results * 2]
    common_fields = {"source_system": "A", "batch_id": "1", "target_table": "t"}
    return {
        "load_results": rows(
            "run_id file_id status finished_at", *timestamped_results, **common_fields
        )
    }


def test_failure_streak_ends_on_any_successful_record(expect):
    streaks = [
        ("A", "t", 1, 2, 2, 2, at_hour(1), 4),
        ("A", "t", 5, 5, 1, 1, at_hour(5), None),
    ]
    expect(reports.failure_streaks, make_two_file_runs(), *streaks)


def test_retry_history_measures_recovery_time_from_first_failure(expect):
    histories = [
        ("A", "1", 10, 3, 2, at_hour(1), at_hour(4), 10_800.0, OK),
        ("A", "1", 20, 3, 3, at_hour(2), None, None, FAILED),
    ]
    expect(reports.retry_history, make_two_file_runs(), *histories)


def test_error_signatures_ignores_numbers_case_and_trailing_lines(expect):
    # The error messages are synthetic.
    load_results = [
        (1, 10, FAILED, "Timeout after 30 s\nat line 1", at_hour(1)),
        (2, 10, FAILED, " TIMEOUT\tafter  5 s", at_hour(2)),
    ]
    load_results += [
        (2, 20, FAILED, "", at_hour(2)),
        (3, 10, OK, "Timeout after 1 s", at_hour(3)),
    ]
    expect(
        reports.error_signatures,
        {
            "load_results": rows(
                "run_id file_id status message finished_at",
                *load_results,
                source_system="A",
            )
        },
        ("timeout after # s", 2, 1, 2, 1, at_hour(1), at_hour(2)),
        ("", 1, 1, 1, 1, at_hour(2), at_hour(2)),
    )


def make_partially_failed_file() -> dict[str, list[dict]]:
    load_results = [
        (10, 1, OK, "t1", 7, "fine"),
        (10, 2, FAILED, "t2", 0, "refused"),
        (20, 3, OK, "t1", 7, "fine"),
    ]
    return {
        "load_results": rows(
            "file_id conf_id status target_table publish_count message",
            *load_results,
            run_id=1,
        )
    }


def test_partially_failed_file_is_marked_failed_with_first_record_details(expect):
    statuses = [
        (1, 10, FAILED, 1, "t1", 7, "File processing failed", 2, 1),
        (1, 20, OK, 3, "t1", 7, "fine", 1, 0),
    ]
    expect(reports.status_per_file, make_partially_failed_file(), *statuses)


def test_status_rollup_reports_both_statuses_for_partially_failed_file(expect):
    statuses = [(10, OK, "t1"), (10, FAILED, "t2"), (20, OK, "t1")]
    expect(
        reports.status_rollup_by_status,
        make_partially_failed_file(),
        *statuses,
        columns="file_id status_new target_table",
    )
