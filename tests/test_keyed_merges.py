"""Tests for shuffle counts and edge-case handling in keyed merges. All data is synthetic."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from lakeferry.equivalent_sql import load_equivalent_sql
from lakeferry.jobs.merge import keyed_layout, merge_batch
from lakeferry.operators.versions import (
    merge_versions,
    get_latest_versions_by_range,
    get_latest_versions,
)
from lakeferry.runtime import materialize
from lakeferry.scenario import BATCH_ID
from lakeferry.sinks.parquet_table import Layout, ParquetTable
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.schemas import SHIPMENT_KEY
from lakeferry.streaming.replication import upsert_latest_versions
from lakeferry.streaming.streams import catch_up, stream_table
from tests.support import (
    assert_same_rows,
    configured,
    connect,
    get_executed_plan,
    frame,
    write_rows,
)

KEY = ["data_src_nm", *SHIPMENT_KEY]
EIGHT_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def shuffles(spark, monkeypatch) -> list[str]:
    """Record the type (`hash` or `range`) of each shuffle in the plans of checkpointed or written DataFrames."""
    shuffle_types = []

    def spy_on(cls: type, method_name: str, get_df) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            shuffle_types.extend(
                re.findall(
                    r"Exchange (hash|range)partitioning",
                    get_executed_plan(get_df(self)),
                )
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "checkpoint", lambda df: df.select("*"))
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return shuffle_types


def lines(shipment_ids, batch_id: str | None, **overrides) -> list[dict]:
    base_row = {"data_src_nm": "a", "line_no": 1, "batch_id": batch_id} | overrides
    return [base_row | {"shipment_id": shipment_id} for shipment_id in shipment_ids]


def assert_in_eight_ranges(df, partition_expr) -> None:
    bounds = (
        df.groupBy(partition_expr)
        .agg(F.min("shipment_id"), F.max("shipment_id"))
        .collect()
    )
    ranges = sorted((min_id, max_id) for _, min_id, max_id in bounds)
    assert len(ranges) == 8 and all(
        lower[1] < upper[0] for lower, upper in pairwise(ranges)
    )


def test_micro_batch_shuffles_once_unless_merging_with_existing_versions(
    spark, tmp_path, shuffles
):
    schema = frame(spark, "pub_shipments", []).schema
    target = ParquetTable(spark, f"{tmp_path}/table").create(
        schema, keyed_layout(SHIPMENT_KEY)
    )

    def run_micro_batch(name: str, rows: list[dict]) -> None:
        shuffles.clear()
        write_rows(
            tmp_path / f"pub_shipments.parquet/{name}.parquet", "pub_shipments", rows
        )
        with configured(spark, EIGHT_PARTITION_SETTINGS):
            published = stream_table(spark, str(tmp_path), "pub_shipments")
            catch_up(
                upsert_latest_versions(
                    published, SHIPMENT_KEY, target, f"{tmp_path}/checkpoint"
                )
            )

    run_micro_batch(
        "first", lines(range(4000), "2") + lines(range(100), "3", del_flg="1")
    )
    assert shuffles == ["range"]
    assert_in_eight_ranges(target.read(), input_file_name())

    run_micro_batch("second", lines(range(2000), "1") + lines(range(3000, 5000), "4"))
    # The third shuffle contains only the unmatched rows from the rewritten files.
    assert shuffles == ["range"] * 3
    expected = lines(range(100, 3000), "2") + lines(range(3000, 5000), "4")
    assert_same_rows(target.read(), frame(spark, "pub_shipments", expected))


@pytest.mark.parametrize(
    ("shipment_id", "keys"),
    [("if(id % 3 = 0, 0, id)", 40_001), ("id DIV 20", 3000)],
    ids=["hot key", "many versions"],
)
def test_heavily_duplicated_keys_are_deduplicated_before_range_partitioning(
    spark, monkeypatch, shipment_id, keys
):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "'a' AS data_src_nm",
        f"{shipment_id} AS shipment_id",
        "1 AS line_no",
        "'1' AS batch_id",
        "id AS published_at",
    )
    row_counts = []
    original_repartition = type(df).repartitionByRange
    monkeypatch.setattr(
        type(df),
        "repartitionByRange",
        lambda *args: row_counts.append(args[0].count()) or original_repartition(*args),
    )
    with configured(spark, EIGHT_PARTITION_SETTINGS):
        latest_df = get_latest_versions_by_range(df, KEY)
        assert row_counts == [keys]
        assert_in_eight_ranges(latest_df, spark_partition_id())
        assert_same_rows(latest_df, get_latest_versions(df, KEY))


@pytest.mark.parametrize("condition", ["true", "false", "shipment_id IS NULL"])
def test_latest_versions_by_range_handles_null_keys_duplicates_and_empty_input(
    spark, odd_folder, condition
):
    df = Dataset(spark, odd_folder)["pub_shipments"].filter(condition)
    for input_df in (df, df.unionByName(df)):
        assert_same_rows(
            get_latest_versions_by_range(input_df, KEY), get_latest_versions(df, KEY)
        )


def test_merge_batch_shuffles_once_and_writes_range_partitioned_files(
    spark, tmp_path, shuffles
):
    existing_df = frame(spark, "tgt_shipments", lines(range(3000), "1"))
    target = ParquetTable(spark, str(tmp_path)).create(
        existing_df, keyed_layout(SHIPMENT_KEY)
    )
    shuffles.clear()
    with configured(spark, EIGHT_PARTITION_SETTINGS):
        merge_batch(
            frame(spark, "pub_shipments", lines(range(1000, 5000), "2")),
            target,
            SHIPMENT_KEY,
            "2",
        )

    assert shuffles == ["range"]
    assert_in_eight_ranges(target.read().filter("batch_id = '2'"), input_file_name())
    assert dict(target.read().groupBy("batch_id").count().collect()) == {
        "1": 1000,
        "2": 4000,
    }


@pytest.mark.parametrize("matched", [False, True])
@pytest.mark.parametrize("limit", [99, 100])
def test_keys_with_newer_target_versions_keep_all_rows_with_or_without_broadcast(
    spark, limit, matched
):
    retained = (
        lines(range(100), "3") * 2 + lines(range(100), "1") + lines(range(100), None)
    )
    existing_df = frame(
        spark,
        "tgt_shipments",
        retained + lines(range(100, 300), "1") * 2 + lines(range(100, 300), None),
    )
    inserted = lines(range(200, 4000), "2")
    batch_df = frame(
        spark,
        "pub_shipments",
        lines(range(50), "2") + lines(range(50, 200), "2", del_flg="1") + inserted,
    )
    with configured(
        spark, EIGHT_PARTITION_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        latest_df = materialize(get_latest_versions_by_range(batch_df, KEY))
        merged_df = merge_versions(
            existing_df, latest_df, KEY, "2", limit, matched=matched, ranged=True
        )

        assert ("SortMergeJoin" in get_executed_plan(merged_df)) == (limit < 100)
        assert_same_rows(merged_df, frame(spark, "tgt_shipments", retained + inserted))
        assert_in_eight_ranges(merged_df.filter("batch_id = '2'"), spark_partition_id())


@pytest.mark.parametrize(
    "layout", [keyed_layout(SHIPMENT_KEY), Layout("data_src_nm", ["batch_id"])]
)
def test_merge_handles_null_keys_and_duplicates_consistently_across_layouts(
    spark, odd_folder, tmp_path, layout
):
    published_df, existing_df = Dataset(spark, odd_folder).pair("shipments")
    target = ParquetTable(spark, str(tmp_path)).create(existing_df, layout)

    assert merge_batch(published_df, target, SHIPMENT_KEY, "no such batch") == 0
    merge_batch(published_df.unionByName(published_df), target, SHIPMENT_KEY, BATCH_ID)

    assert_same_rows(
        target.read(),
        connect(odd_folder)
        .sql(load_equivalent_sql("merge_by_primary_key"))
        .to_arrow_table(),
    )
