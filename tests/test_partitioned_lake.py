"""A lake partitioned by slice and batch must behave like an unpartitioned one, though Spark lists partition columns last."""

from dataclasses import replace

import pytest
from lakeferry.model import SLICE_BATCH_KEY
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.schemas import PUBLISHED_SCHEMAS, TARGET_SCHEMAS
from lakeferry.streaming.replication import append_rows
from lakeferry.streaming.streams import catch_up, stream_table
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_rows, frame, write_partitioned, write_tables

# Queries that copy, compare or stream whole rows. All others select columns by name.
WHOLE_ROW_QUERIES = """
    load_full_slice load_incremental_batch load_incremental_purge repair_drifted_batches replicate_batch
    initial_load merge_by_primary_key validated_load warehouse_connector_load backfill_added_columns
    mapped_projection reconcile_rows reconcile_fingerprints full_load_waste
    stream_replicate_rows stream_upsert_current stream_publish_volume
""".split()


@pytest.fixture(scope="module")
def twins(spark, tmp_path_factory) -> tuple[str, str]:
    """Write unpartitioned and partitioned copies of the edge-case tables and return their paths.

    Partition paths cannot distinguish '' from null, so both copies use null for empty partition values.
    """
    tables = make_edge_case_tables(seed=1)
    for name in PUBLISHED_SCHEMAS | TARGET_SCHEMAS:
        tables[name] = [
            row | {column: row[column] or None for column in SLICE_BATCH_KEY}
            for row in tables[name]
        ]
    unpartitioned_folder = write_tables(tmp_path_factory.mktemp("flat"), tables)
    return unpartitioned_folder, write_partitioned(
        spark, tmp_path_factory.mktemp("partitioned"), tables
    )


def test_partitioned_tables_match_unpartitioned_schema_and_rows(spark, twins):
    unpartitioned, partitioned = (Dataset(spark, folder) for folder in twins)
    for name in PUBLISHED_SCHEMAS | TARGET_SCHEMAS:
        assert partitioned[name].dtypes == unpartitioned[name].dtypes
        assert_same_rows(partitioned[name], unpartitioned[name])


def test_stream_discovers_partition_added_between_runs(spark, tmp_path):
    rows = [
        {"file_id": n, "data_src_nm": name, "batch_id": f"0{n}"}
        for n, name in enumerate(["0042", "it's a/b"])
    ]
    for row in rows:
        frame(spark, "pub_shipments", [row]).write.parquet(
            f"{tmp_path}/pub_shipments.parquet", "append", list(SLICE_BATCH_KEY)
        )
        stream_df = stream_table(spark, str(tmp_path), "pub_shipments")
        catch_up(
            append_rows(
                stream_df,
                ["0042", "it's a/b"],
                f"{tmp_path}/table",
                f"{tmp_path}/checkpoint",
            )
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table"), frame(spark, "pub_shipments", rows)
    )
