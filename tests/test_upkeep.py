"""Test journal resync, column backfill and log archival on small inputs with known results."""

from datetime import date, datetime

import pytest

from lakeferry.jobs.archive import ArchivedLog, archive_replicated_files
from lakeferry.jobs.backfill import backfill_columns
from lakeferry.jobs.resync import resync_journal
from lakeferry.sinks.lake_control import JOURNAL_LAYOUT
from lakeferry.sinks.parquet_table import Layout, ParquetTable
from lakeferry.sources.schemas import VISIT_KEY
from tests.support import frame

READY_JOURNAL_FIELDS = {
    "batch_id": "1",
    "published_status": "SUCCESS",
    "curated_status": "SUCCESS",
}


def test_resync_reopens_false_successes_and_confirms_lost_updates(spark, tmp_path):
    statuses = {1: "SUCCESS ", 2: None, 3: "FAILED", 4: None, 5: None, 6: "SUCCESS"}
    entries = [
        READY_JOURNAL_FIELDS | {"file_id": file_id, "target_status": status}
        for file_id, status in statuses.items()
    ]
    journal = ParquetTable(spark, str(tmp_path)).create(
        frame(spark, "ingestion_log", entries), JOURNAL_LAYOUT
    )
    loaded_rows = [{"file_id": file_id, "batch_id": "1"} for file_id in (2, 3, 4, 6)]
    purged_rows = [
        {"file_id": file_id, "batch_id": "1", "del_flg": "1"} for file_id in (4, 6)
    ]
    published_df = frame(
        spark,
        "pub_accounts",
        [*loaded_rows, *purged_rows, {"file_id": 1, "batch_id": "1"}],
    )
    table_pairs = {
        "accounts": (published_df, frame(spark, "tgt_accounts", loaded_rows))
    }

    first_run, second_run = (
        resync_journal(journal, table_pairs, date(2024, 3, 31))
        .orderBy("file_id")
        .collect()
        for _ in range(2)
    )

    assert [row.action for row in first_run] == [
        "REOPENED",
        "CONFIRMED",
        "KEPT",
        "KEPT",
        "KEPT",
        "KEPT",
    ]
    assert {row.action for row in second_run} == {"KEPT"}
    state_by_file = {
        row.file_id: (row.target_status, row.target_completed_at)
        for row in journal.read().collect()
    }
    assert (state_by_file[1], state_by_file[2]) == (
        (None, None),
        ("SUCCESS", datetime(2024, 3, 31)),
    )


def test_backfill_uses_only_unambiguous_values_and_is_idempotent(spark, tmp_path):
    notes = [(1, "x"), (1, "x"), (2, "x"), (2, None), (None, "x")]
    published_df = frame(
        spark,
        "pub_visits",
        [{"data_src_nm": "a", "visit_id": n, "notes": text} for n, text in notes],
    )
    target_df = frame(
        spark,
        "tgt_visits",
        [{"data_src_nm": "a", "visit_id": n} for n in (None, 1, 1, 2, 3)],
    )
    output_table = ParquetTable(spark, str(tmp_path))

    for _ in range(2):
        backfill_columns(published_df, target_df, VISIT_KEY, output_table)

    assert output_table.read().orderBy("visit_id").select(
        "notes", "backfill"
    ).collect() == [
        (None, "NO_SOURCE"),
        ("x", "FILLED"),
        ("x", "FILLED"),
        (None, "AMBIGUOUS"),
        (None, "NO_SOURCE"),
    ]


def test_interrupted_archival_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def create_archived_log(
        name: str, rows: list[dict], batch_column: str
    ) -> ArchivedLog:
        log = ParquetTable(spark, f"{tmp_path}/{name}").create(
            frame(spark, name, rows), Layout(batch_column)
        )
        return ArchivedLog(
            log,
            ParquetTable(spark, f"{tmp_path}/old_{name}").create(
                log.schema, log.layout
            ),
        )

    def interrupt_rewrite(*_, **__):
        raise KeyboardInterrupt

    entries = [
        (1, "1", "SUCCESS"),
        (1, "1", "SUCCESS"),
        (2, "1", "SUCCESS"),
        (2, "1", None),
        (3, "2", "SUCCESS"),
    ]
    journal_rows = [
        dict(zip(("file_id", "batch_id", "target_status"), entry, strict=True))
        for entry in entries
    ]
    journal = create_archived_log("ingestion_log", journal_rows, "batch_id")
    file_log = create_archived_log(
        "file_log",
        [{"file_id": n, "parent_batch_id": "1"} for n in (1, 1, 2, 4)],
        "parent_batch_id",
    )

    for interrupted_log in (file_log, journal):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(interrupted_log.log, "rewrite", interrupt_rewrite)
            archive_replicated_files(journal, [file_log], cutoff="2")
    for _ in range(2):
        archive_replicated_files(journal, [file_log], cutoff="2")

    file_ids = [
        sorted(row.file_id for row in table.read().collect())
        for table in (*journal, *file_log)
    ]
    assert file_ids == [[2, 2, 3], [1, 1], [2, 4], [1, 1]]
