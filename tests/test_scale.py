"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from lakeferry.audits.integrity import find_unapplied_deletes
from lakeferry.audits.queries import (
    full_load_waste,
    orphan_accounts,
    reconcile_counts,
    reconcile_rows,
)
from lakeferry.equivalent_sql import load_equivalent_sql
from lakeferry.jobs.loader import Loader, raise_on_failure
from lakeferry.jobs.merge import keyed_layout, merge_batch
from lakeferry.model import FULL, INCR, INCR_PURGE, Feed, Load
from lakeferry.monitoring.queries import status_per_file
from lakeferry.operators.layout import repartition_with_salting
from lakeferry.operators.outcomes import apply_journal_updates, build_journal_updates
from lakeferry.operators.replace import get_incoming_rows
from lakeferry.operators.versions import merge_versions, get_latest_versions
from lakeferry.plans.queries import pending_files
from lakeferry.runtime import (
    broadcast_if_small,
    collect_bounded,
    materialize,
    create_local_dataframe,
    get_shared_folder,
)
from lakeferry.sinks.parquet_table import Layout, ParquetTable
from lakeferry.sinks.warehouse import ParquetWarehouse
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.lake import FolderLake
from lakeferry.sources.schemas import SHIPMENT_KEY
from tests.odd_tables import SELECT_LISTS
from tests.support import (
    assert_same_rows,
    configured,
    connect,
    get_executed_plan,
    frame,
    write_tables,
)
from tests.test_failures import make_pending_tables

# Make Spark treat a few thousand rows as skewed and too large to broadcast.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


def make_skewed_rows(spark, table: str, key_column: str, **values):
    """Build a DataFrame with the schema of `table` where a third of the rows share one `key_column` value."""
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    columns = [
        (skewed_key if field.name == key_column else lit(values.get(field.name)))
        .cast(field.dataType)
        .alias(field.name)
        for field in frame(spark, table, []).schema
    ]
    return spark.range(60_000, numPartitions=8).select(columns)


def test_multiple_loads_share_one_filtered_scan_without_shuffle(spark, odd_folder):
    dataset = Dataset(spark, odd_folder)
    loads = [
        Load(
            Feed.between("pub_visits", "tgt_visits", select_list),
            mode,
            f"slice {n}",
            f"batch {n + day}",
        )
        for n, (select_list, mode) in enumerate(
            zip(SELECT_LISTS["visits"], (FULL, INCR, INCR_PURGE), strict=True)
        )
        for day in range(30)
    ]
    plan = get_executed_plan(
        get_incoming_rows(dataset.lake(), loads, dataset["tgt_visits"].schema)
    )

    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert re.search(r"PushedFilters: \[[^]]*data_src_nm", plan)


@pytest.mark.parametrize(
    "query", [reconcile_counts, reconcile_rows, orphan_accounts, status_per_file]
)
def test_query_shuffles_once_after_partial_aggregation(spark, odd_folder, query):
    plan = get_executed_plan(query(spark, odd_folder))

    assert plan.count("Exchange") == 1 and "partial_" in plan.split("Exchange")[1]
    assert "Join" not in plan and "Window" not in plan


def test_reconcile_counts_reads_only_three_columns(spark, odd_folder):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", get_executed_plan(reconcile_counts(spark, odd_folder))
    )
    assert (
        read_schemas
        == ["struct<del_flg:string,data_src_nm:string,batch_id:string>"] * 6
    )


def test_journal_update_uses_skew_join_for_skewed_file_id(spark):
    journal_df = materialize(
        make_skewed_rows(
            spark, "ingestion_log", "file_id", data_source="a", batch_id="1"
        )
    )
    results_df = materialize(
        make_skewed_rows(
            spark, "load_results", "file_id", source_system="a", batch_id="1", run_id=1
        )
    )
    journal_df = journal_df.withColumn("published_location", expr("uuid()"))
    with configured(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_executed_plan(
            apply_journal_updates(
                journal_df, build_journal_updates(results_df), date(2024, 3, 1)
            )
        )


@pytest.mark.parametrize(
    ("limit", "step"), [(39_999, "skew=true"), (40_001, "BroadcastHashJoin")]
)
def test_merge_uses_skew_or_broadcast_join_for_skewed_key(spark, limit, step):
    key_columns = ["data_src_nm", "shipment_id", "line_no"]
    df = make_skewed_rows(
        spark, "tgt_shipments", "shipment_id", data_src_nm="a", line_no=1, batch_id="1"
    )
    df = materialize(df.withColumn("lot_number", expr("uuid()")))
    with configured(spark, LARGE_SCALE_SETTINGS):
        assert step in get_executed_plan(
            merge_versions(
                df, get_latest_versions(df, key_columns), key_columns, "1", limit
            )
        )


def test_find_unapplied_deletes_skips_broadcast_above_limit(spark, odd_folder):
    published_df, target_df = Dataset(spark, odd_folder).pair("shipments")
    with configured(spark, LARGE_SCALE_SETTINGS):
        result_df = find_unapplied_deletes(
            published_df, target_df, SHIPMENT_KEY, "net_amount", broadcast_limit=1
        )
        assert "Broadcast" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df,
        connect(odd_folder)
        .sql(load_equivalent_sql("surviving_deleted_keys"))
        .to_arrow_table(),
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    partition_key = when(col("id") % 1000 == 0, "small").otherwise("hot").alias("name")
    df = spark.range(60_000, numPartitions=8).select(
        partition_key, expr("uuid()").alias("text")
    )
    with configured(spark, LARGE_SCALE_SETTINGS):
        table = ParquetTable(spark, str(tmp_path)).create(df, Layout("name"))

    assert len(table.read(["hot"]).inputFiles()) == 8
    assert len(table.read(["small"]).inputFiles()) == 1


def test_salting_spreads_highly_compressible_duplicates_across_tasks(spark):
    partition_key = (
        when(col("id") % 3 == 0, None)
        .otherwise(col("id") % 1000)
        .cast("string")
        .alias("name")
    )
    df = spark.range(3_000_000, numPartitions=8).select(partition_key)
    key_counts = dict(df.groupBy("name").count().collect())
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        partition_counts = (
            repartition_with_salting(df, "name", key_counts)
            .groupBy("name", spark_partition_id())
            .count()
            .collect()
        )

    assert max(row["count"] for row in partition_counts) <= 250_000
    assert sum(row.name is not None for row in partition_counts) == 1000


def test_equivalent_select_lists_share_one_prunable_projection(spark, odd_folder):
    dataset = Dataset(spark, odd_folder)
    schema = dataset["tgt_shipments"].schema
    loads = [
        Load(
            Feed.between("pub_shipments", "tgt_shipments", select_list),
            FULL,
            slice_name,
        )
        for slice_name, select_list in {"a": "*", "b": ", ".join(schema.names)}.items()
    ]
    plan = get_executed_plan(
        get_incoming_rows(dataset.lake(), loads, schema).select("quantity")
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<quantity:int,data_src_nm:string>"
    ]


@pytest.mark.parametrize(
    ("mode", "untouched"), [(INCR, [0, 1, 3]), (INCR_PURGE, [0, 3]), (FULL, [3])]
)
def test_load_rewrites_only_batches_with_deletes(spark, tmp_path, mode, untouched):
    rows = [
        (0, "a", "1", "0"),
        (1, "a", "2", "1"),
        (2, "a", "3", "0"),
        (3, "b", "3", "1"),
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "file_id bigint, data_src_nm string, batch_id string, del_flg string",
    )
    df.write.parquet(f"{tmp_path}/published.parquet")
    warehouse = ParquetWarehouse(spark, str(tmp_path), "BASE")
    target = warehouse.create("target", df.schema)
    for batch_id in "123":
        target.replace_where(
            col("batch_id") == batch_id, df.filter(col("batch_id") == batch_id)
        )
    files_before = set(target.read().inputFiles())

    load = Load(Feed.between("published", "target"), mode, "a", "3")
    raise_on_failure(
        Loader(spark, FolderLake(spark, str(tmp_path)), warehouse).run([load])
    )

    untouched_df = spark.read.parquet(
        *(files_before & set(target.read().inputFiles())), recursiveFileLookup=True
    )
    assert sorted(row.file_id for row in untouched_df.collect()) == untouched


def test_merging_a_few_keys_leaves_most_files_untouched(spark, tmp_path):
    df = spark.range(80_000).selectExpr(
        "'a' AS data_src_nm", "id", "string(id % 7) AS batch_id", "'0' AS del_flg"
    )
    df = df.withColumn("published_at", lit(0))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        target = ParquetTable(spark, str(tmp_path)).create(df, keyed_layout(["id"]))
    files_before = set(target.read().inputFiles())

    merge_batch(
        df.filter("id IN (5, 6, 79990)").withColumn("batch_id", lit("9")),
        target,
        ["id"],
        "9",
    )

    assert (len(files_before), len(files_before - set(target.read().inputFiles()))) == (
        8,
        2,
    )
    assert (target.read().count(), target.read().filter("batch_id = '9'").count()) == (
        80_000,
        3,
    )


def test_join_fanout_from_duplicate_log_rows_is_spread_across_tasks(spark, tmp_path):
    tables = make_pending_tables([("a", "1", "5")])
    folder = write_tables(
        tmp_path,
        tables | {name: tables[name] * 3001 for name in ("file_log", "ingestion_log")},
    )
    partition_counts = [
        row["count"]
        for row in pending_files(spark, folder)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_counts) == 3001**2
        and max(partition_counts) < sum(partition_counts) / 4
    )


def test_full_load_waste_pushes_down_slice_filter_to_source_and_target(
    spark, sample_root
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(full_load_waste(spark, str(sample_root / "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert any("tgt_" in scan for scan in scans)
    assert all(re.search(r"(In|EqualTo)\(data_src_nm", scan) for scan in scans)


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, limit, join):
    with configured(spark, LARGE_SCALE_SETTINGS):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), limit), "id"
        )
        assert join in get_executed_plan(joined_df) and joined_df.count() == 10


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "loads", limit=5)) == 5
    with pytest.raises(ValueError, match="More than 5 loads"):
        collect_bounded(spark.range(6), "loads", limit=5)


def test_shared_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)
