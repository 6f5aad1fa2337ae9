"""Tests for failure handling during runs. Each test builds its own minimal dataset."""

from dataclasses import replace
from functools import partial

import pytest

from lakeferry.jobs.drain import BatchRun, drain_backlog
from lakeferry.jobs.sandbox import Sandbox
from lakeferry.model import LoadError
from lakeferry.plans.queries import load_plan
from lakeferry.runtime import run_in_parallel
from lakeferry.sinks.outcome_log import log_outcomes
from lakeferry.sinks.warehouse import ParquetWarehouse
from tests.support import frame, write_tables

# A non-numeric lot number makes the cast fail at run time, not during analysis.
LOT_AS_QUANTITY = """shipment_id, line_no, account_id, product_code, ship_date, CAST(lot_number AS INT) AS quantity,
    net_amount, lot_number, del_flg, data_src_nm, batch_id, file_id, published_at"""


def make_pending_tables(files: list[tuple[str, str, str]]) -> dict[str, list[dict]]:
    """Build tables with one pending single-row file per (source, batch, lot number). Each source has its own slice."""
    sources = sorted({source for source, _, _ in files})
    indexed_files = [(file_id, *file) for file_id, file in enumerate(files)]
    return {
        "file_log": [
            {
                "file_id": file_id,
                "source_system": source,
                "parent_batch_id": batch,
                "pattern_name": "SHIP",
            }
            for file_id, source, batch, _ in indexed_files
        ],
        "ingestion_log": [
            {"file_id": file_id, "data_source": source, "batch_id": batch}
            | {"curated_status": "SUCCESS", "published_status": "SUCCESS"}
            for file_id, source, batch, _ in indexed_files
        ],
        "pub_shipments": [
            {
                "file_id": file_id,
                "data_src_nm": source,
                "batch_id": batch,
                "lot_number": lot,
            }
            for file_id, source, batch, lot in indexed_files
        ],
        "load_config": [
            {
                "configuration_id": 1,
                "source_system": source,
                "source_object_name": "SHIP",
            }
            | {"publish_tablename": "pub_shipments", "active_flag": "A"}
            for source in sources
        ],
        "replicate_map": [
            {
                "source_system": source,
                "source_table": "pub_shipments",
                "target_table": "tgt_shipments",
            }
            | {"partition_column": source, "source_columns": LOT_AS_QUANTITY}
            | {"data_load_flag": "A", "truncate_load_flag": "N", "del_flg": "N"}
            for source in sources
        ],
    }


def make_sandbox(spark, tmp_path, tables: dict[str, list[dict]]) -> Sandbox:
    return Sandbox(
        spark, write_tables(tmp_path, tables), ["tgt_shipments", "ingestion_log"]
    )


def get_journal_statuses(sandbox: Sandbox) -> list[str | None]:
    return [row.target_status for row in sorted(sandbox.journal.read().collect())]


def get_loaded_file_ids(sandbox: Sandbox) -> list[int]:
    return sorted(
        row.file_id for row in sandbox.warehouse.table("tgt_shipments").read().collect()
    )


def refuse(*_):
    raise LoadError("The warehouse is down")


def inject_write_failures(monkeypatch, should_fail, error_type=LoadError) -> list:
    """Fail every warehouse write that includes a load matching `should_fail`. Return the list of attempted writes."""
    attempted_writes = []
    original_replace = ParquetWarehouse.replace

    def replace_or_fail(warehouse, table, loads, incoming):
        attempted_writes.append(loads)
        if any(map(should_fail, loads)):
            raise error_type("Refused")
        original_replace(warehouse, table, loads, incoming)

    monkeypatch.setattr(ParquetWarehouse, "replace", replace_or_fail)
    return attempted_writes


def test_concurrent_runs_all_append_to_outcome_log(spark, tmp_path):
    runs = [
        frame(spark, "load_results", [{"run_id": run_id}] * 4) for run_id in range(8)
    ]

    run_in_parallel(
        spark, [partial(log_outcomes, records, str(tmp_path)) for records in runs]
    )

    assert sorted(
        row.run_id for row in spark.read.parquet(str(tmp_path)).collect()
    ) == sorted([*range(8)] * 4)
    assert not any(path.is_dir() for path in tmp_path.iterdir())


def test_invalid_row_blocks_later_batches_from_same_source(spark, tmp_path):
    files = [
        ("a", "1", "5"),
        ("a", "2", "five"),
        ("a", "3", "6"),
        ("b", "2", "7"),
        ("b", "3", "8"),
    ]
    sandbox = make_sandbox(spark, tmp_path, make_pending_tables(files))

    runs, reports = drain_backlog(sandbox.deployment(), "prod")

    assert runs == [
        BatchRun("a", 1, "1", 1, 0, False),
        BatchRun("b", 1, "2", 1, 0, False),
        BatchRun("a", 2, "2", 1, 1, True),
        BatchRun("b", 2, "3", 1, 0, False),
    ]
    assert len(reports) == 2
    assert get_journal_statuses(sandbox) == [
        "SUCCESS",
        "FAILED",
        None,
        "SUCCESS",
        "SUCCESS",
    ]
    assert get_loaded_file_ids(sandbox) == [0, 3, 4]


def test_write_failure_blocks_only_affected_source(spark, tmp_path, monkeypatch):
    sandbox = make_sandbox(
        spark,
        tmp_path,
        make_pending_tables(
            [(source, batch, "5") for source in "ab" for batch in "12"]
        ),
    )
    inject_write_failures(
        monkeypatch, lambda load: (load.source_system, load.batch_id) == ("a", "1")
    )

    runs, _ = drain_backlog(sandbox.deployment(), "prod")

    assert runs == [
        ("a", 1, "1", 1, 1, True),
        ("b", 1, "1", 1, 0, False),
        ("b", 2, "2", 1, 0, False),
    ]
    assert get_journal_statuses(sandbox) == ["FAILED", None, "SUCCESS", "SUCCESS"]
    assert get_loaded_file_ids(sandbox) == [2, 3]
