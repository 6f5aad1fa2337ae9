"""Test that streaming results match batch results despite out-of-order micro-batches, restarts and replays."""

import os
import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.equivalent_sql import load_equivalent_sql
from lakeferry.jobs.merge import keyed_layout
from lakeferry.jobs.sandbox import Sandbox
from lakeferry.sinks.parquet_table import ParquetTable
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.schemas import PUBLISHED_SCHEMAS, SHIPMENT_KEY
from lakeferry.streaming.queries import stream_triggered_loads
from lakeferry.streaming.replication import (
    append_rows,
    upsert_latest_versions,
    load_on_workflow_run,
)
from lakeferry.streaming.status import file_status, hourly_volume, work_queue
from lakeferry.streaming.streams import catch_up, interrupt, stream_table
from tests.brute_force import ReferenceModel
from tests.support import assert_same_rows, connect, frame, to_row_dicts, write_rows

NUM_DELIVERIES = 3


class StreamFeeder:
    """Writes a dataset's tables to a streaming file source in several batches."""

    def __init__(self, spark, folder: str, root: Path):
        self.spark = spark
        self.root = root
        self.source = connect(folder)
        self.table = str(root / "table")
        self.checkpoint = str(root / "checkpoint")

    def stream(self, table_name: str):
        return stream_table(self.spark, str(self.root), table_name)

    def deliver(
        self, table_names: list[str], make_writer: Callable[[], DataStreamWriter]
    ) -> None:
        tables = {
            name: to_row_dicts(self.source.table(name).to_arrow_table())
            for name in table_names
        }
        for rows in tables.values():
            random.Random(7).shuffle(rows)
        for part in range(NUM_DELIVERIES):
            for name, rows in tables.items():
                write_rows(
                    self.root / f"{name}.parquet/{part}.parquet",
                    name,
                    rows[part::NUM_DELIVERIES],
                )
            catch_up(make_writer())
            if part == 1:
                self.forget_commit(part)

    def forget_commit(self, micro_batch_id: int) -> None:
        """Delete a checkpoint commit to simulate a crash after the write but before the commit."""
        (commits_dir,) = Path(self.checkpoint).rglob("commits")
        (commits_dir / str(micro_batch_id)).unlink()
        (commits_dir / f".{micro_batch_id}.crc").unlink(missing_ok=True)

    def stored(self):
        return ParquetTable(self.spark, self.table).read()

    def expected(self, query_name: str):
        return self.source.sql(load_equivalent_sql(query_name)).to_arrow_table()


@pytest.fixture
def inbox(spark, odd_folder, tmp_path) -> StreamFeeder:
    return StreamFeeder(spark, odd_folder, tmp_path)


def expected_visits_after_all_runs(folder: str) -> list[dict]:
    model = ReferenceModel(folder)
    for run in sorted(model.tables["workflow_runs"], key=lambda run: run["run_id"]):
        if run["environment"] == "prod" and run["batch_id"] is not None:
            model.load(run["source_system"], "pub_visits", run["batch_id"])
    return model.tables["tgt_visits"]


def test_work_queue(spark, odd_folder, inbox):
    log_tables = ["file_log", "ingestion_log"]
    config_df = Dataset(spark, odd_folder)["load_config"]
    inbox.deliver(
        log_tables,
        lambda: work_queue(
            *map(inbox.stream, log_tables), config_df, inbox.table, inbox.checkpoint
        ),
    )
    assert_same_rows(inbox.stored(), inbox.expected("stream_pending_files"))


def test_file_status(inbox):
    inbox.deliver(
        ["load_results"],
        lambda: file_status(
            inbox.stream("load_results"), inbox.table, inbox.checkpoint
        ),
    )
    assert_same_rows(inbox.stored(), inbox.expected("stream_journal_status"))


def test_hourly_volume(inbox):
    inbox.deliver(
        list(PUBLISHED_SCHEMAS),
        lambda: hourly_volume(
            {name: inbox.stream(name) for name in PUBLISHED_SCHEMAS},
            inbox.table,
            inbox.checkpoint,
        ),
    )
    assert_same_rows(inbox.stored(), inbox.expected("stream_publish_volume"))


def test_rows_are_appended_exactly_once(spark, inbox):
    slices = ["0042", "it's a/b=c"]
    inbox.deliver(
        ["pub_shipments"],
        lambda: append_rows(
            inbox.stream("pub_shipments"), slices, inbox.table, inbox.checkpoint
        ),
    )
    published_rows = to_row_dicts(inbox.source.table("pub_shipments").to_arrow_table())
    assert_same_rows(
        spark.read.parquet(inbox.table),
        [row for row in published_rows if row["data_src_nm"] in slices],
    )


def test_interrupted_stream_resumes_with_remaining_input(spark, inbox):
    for file_id in range(3):
        row = {"file_id": file_id, "data_src_nm": "a"}
        write_rows(
            inbox.root / f"pub_shipments.parquet/{file_id}.parquet",
            "pub_shipments",
            [row],
        )

    def run_and_get_file_ids(
        run_stream: Callable[[DataStreamWriter], None],
    ) -> list[int]:
        rate_limited_df = stream_table(
            spark, str(inbox.root), "pub_shipments", bytes_per_micro_batch=1
        )
        run_stream(append_rows(rate_limited_df, ["a"], inbox.table, inbox.checkpoint))
        return sorted(
            row.file_id
            for row in spark.read.schema("file_id long").parquet(inbox.table).collect()
        )

    assert len(run_and_get_file_ids(interrupt)) <= 1
    assert run_and_get_file_ids(catch_up) == [0, 1, 2]


def test_file_with_old_modification_time_is_ingested(spark, inbox):
    for file_id, year in enumerate([2024, 2020]):
        path = inbox.root / f"pub_shipments.parquet/{file_id}.parquet"
        write_rows(path, "pub_shipments", [{"file_id": file_id, "data_src_nm": "a"}])
        os.utime(path, (0, datetime(year, 1, 1).timestamp()))
        catch_up(
            append_rows(
                inbox.stream("pub_shipments"), ["a"], inbox.table, inbox.checkpoint
            )
        )
    assert sorted(row.file_id for row in spark.read.parquet(inbox.table).collect()) == [
        0,
        1,
    ]


def test_upsert_latest_versions(spark, odd_folder, inbox):
    schema = Dataset(spark, odd_folder)["pub_shipments"].schema
    target = ParquetTable(spark, inbox.table).create(schema, keyed_layout(SHIPMENT_KEY))
    inbox.deliver(
        ["pub_shipments"],
        lambda: upsert_latest_versions(
            inbox.stream("pub_shipments"), SHIPMENT_KEY, target, inbox.checkpoint
        ),
    )
    assert_same_rows(inbox.stored(), inbox.expected("stream_upsert_current"))


def test_failure_between_merge_writes_preserves_deletes_and_reinserts(
    spark, inbox, monkeypatch
):
    schema = frame(spark, "pub_shipments", []).schema
    target = ParquetTable(spark, inbox.table).create(schema, keyed_layout(SHIPMENT_KEY))

    def upsert_batch(batch_id: str, delete_flags: dict[int, str]) -> None:
        base_row = {"data_src_nm": "a", "line_no": 1, "batch_id": batch_id}
        rows = [
            base_row | {"shipment_id": shipment_id, "del_flg": flag}
            for shipment_id, flag in delete_flags.items()
        ]
        write_rows(
            inbox.root / f"pub_shipments.parquet/{batch_id}.parquet",
            "pub_shipments",
            rows,
        )
        catch_up(
            upsert_latest_versions(
                inbox.stream("pub_shipments"), SHIPMENT_KEY, target, inbox.checkpoint
            )
        )

    def fail_rewrite(*_, **__):
        raise OSError("Stopped")

    upsert_batch("1", {1: "0", 2: "1"})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(target, "rewrite", fail_rewrite)
        upsert_batch("3", {1: "1", 2: "0"})
    upsert_batch("2", {1: "0", 2: "1"})

    assert [(row.shipment_id, row.batch_id) for row in target.read().collect()] == [
        (2, "3")
    ]


def test_triggered_loads_in_single_pass(spark, folder):
    assert_same_rows(
        stream_triggered_loads(spark, folder), expected_visits_after_all_runs(folder)
    )


def test_triggered_loads_with_out_of_order_workflow_runs(spark, odd_folder, inbox):
    sandbox = Sandbox(spark, odd_folder, ["tgt_visits"])
    inbox.deliver(
        ["workflow_runs"],
        lambda: load_on_workflow_run(
            inbox.stream("workflow_runs"),
            sandbox.deployment(),
            "prod",
            inbox.checkpoint,
        ),
    )
    assert_same_rows(
        sandbox.warehouse.table("tgt_visits").read(),
        expected_visits_after_all_runs(odd_folder),
    )
