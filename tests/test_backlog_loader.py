"""Check that each drain round processes only its own batches and that targets match individual runs. All rows are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeferry.jobs.backlog_loader import BacklogLoader
from lakeferry.jobs.drain import drain_backlog
from lakeferry.jobs.loader import Loader, raise_on_failure
from lakeferry.model import FULL, INCR_PURGE, Feed, Load
from lakeferry.sources.batch_copies import BatchCache
from lakeferry.sources.files import Folder
from tests.test_failures import (
    LOT_AS_QUANTITY,
    get_loaded_file_ids,
    refuse,
    make_sandbox,
    get_journal_statuses,
    make_pending_tables,
)


def test_long_backlog_does_not_amplify_reads_or_writes(spark, tmp_path, monkeypatch):
    tables = make_pending_tables(
        [
            (source, batch, "5")
            for source in ("full", "plain", "purging")
            for batch in "123"
        ]
    )
    tables["replicate_map"][0]["truncate_load_flag"] = "Y"
    tables["replicate_map"][2]["del_flg"] = "Y"
    tables["pub_shipments"] += [
        row | {"del_flg": "1"} for row in tables["pub_shipments"][6:]
    ]
    historical_rows = [
        {"file_id": 100, "data_src_nm": "plain"},
        {"file_id": 101, "data_src_nm": "purging"},
    ]
    tables["tgt_shipments"] = tables["pub_shipments"] + historical_rows
    sandbox = make_sandbox(spark, tmp_path, tables)
    input_dfs = []
    original_incoming = Loader._incoming
    monkeypatch.setattr(
        Loader,
        "_incoming",
        lambda *args: input_dfs.append(original_incoming(*args)) or input_dfs[-1],
    )

    drain_backlog(sandbox.deployment(), "prod")

    assert (get_journal_statuses(sandbox), get_loaded_file_ids(sandbox)) == (
        ["SUCCESS"] * 9,
        [*range(9), 8, 100, 101],
    )
    write_counts = Counter(
        (row["file_id"], row["del_flg"])
        for path in Path(sandbox.root).glob("*/tgt_shipments/**/*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    )
    # Rows are written once by setup and once by the drain. The first round also splits out the unflagged rows of later batches.
    rewritten_rows = {(file_id, None) for file_id in (4, 5, 7, 8)}
    assert write_counts == {
        row: 3 if row in rewritten_rows else 2 for row in write_counts
    }
    assert ["pub_shipments" in "".join(df.inputFiles()) for df in input_dfs] == [
        True,
        False,
        False,
    ]


def test_prefetch_failure_does_not_fail_loads(spark, tmp_path, monkeypatch):
    sandbox = make_sandbox(
        spark, tmp_path, make_pending_tables([("a", batch, "5") for batch in "12"])
    )
    monkeypatch.setattr(BatchCache, "add", refuse)

    drain_backlog(sandbox.deployment(), "prod")

    assert (get_journal_statuses(sandbox), get_loaded_file_ids(sandbox)) == (
        ["SUCCESS"] * 2,
        [0, 1],
    )


@pytest.mark.parametrize(
    ("select_list", "mode", "slice_name", "changed"),
    [
        ("*", INCR_PURGE, "a", []),
        (
            LOT_AS_QUANTITY.replace("data_src_nm", "'a' AS data_src_nm"),
            FULL,
            "b",
            [0, 1],
        ),
    ],
    ids=["purged", "added to"],
)
def test_full_load_is_rewritten_after_slice_changes(
    spark, tmp_path, select_list, mode, slice_name, changed
):
    tables = make_pending_tables([("a", "1", "5"), ("b", "1", "6")])
    tables["pub_shipments"][0]["del_flg"] = "1"
    sandbox = make_sandbox(spark, tmp_path, tables)
    loader = BacklogLoader(
        sandbox.deployment(), "prod", Folder(spark, f"{tmp_path}/scratch")
    )
    full_load = Load(Feed.between("pub_shipments", "tgt_shipments"), FULL, "a")
    other_load = Load(
        Feed.between("pub_shipments", "tgt_shipments", select_list),
        mode,
        slice_name,
        "2",
    )

    for load, expected_file_ids in (
        (full_load, [0]),
        (other_load, changed),
        (full_load, [0]),
    ):
        raise_on_failure(loader.run([load]))
        assert get_loaded_file_ids(sandbox) == expected_file_ids
