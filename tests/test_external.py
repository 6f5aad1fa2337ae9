"""Tests for loading into external warehouses and reading from the Spark catalog."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from lakeferry.model import FULL, INCR, INCR_PURGE, Feed, Load, LoadError, TableRef
from lakeferry.operators.replace import get_incoming_rows
from lakeferry.plans.parameters import get_target_database
from lakeferry.runtime import get_shared_folder
from lakeferry.scenario import BATCH_ID, SLICE_NAME
from lakeferry.sinks.external import ConnectorWarehouse, SparkConnector
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.lake import CatalogLake, FolderLake
from lakeferry.sources.schemas import TARGET_SCHEMAS
from tests.support import connect, get_executed_plan, frame

FEED = Feed(TableRef("lake", "pub_shipments"), TableRef("SALES", "tgt_shipments"))
PURGE_LOAD = Load(FEED, INCR_PURGE, SLICE_NAME, BATCH_ID)


def make_recording_connector(schema_ddl: str) -> type[DataSource]:
    """Return a fake connector that records its write options and input row count."""

    class RowCountMessage(WriterCommitMessage):
        def __init__(self, rows: int):
            self.rows = rows

    class RecordingWriter(DataSourceWriter):
        def __init__(self, options: dict):
            self.options = options

        def write(self, iterator):
            return RowCountMessage(sum(1 for _ in iterator))

        def commit(self, messages):
            record = self.options | {"rows": sum(message.rows for message in messages)}
            Path(record.pop("record")).write_text(json.dumps(record))

    class Recording(DataSource):
        def schema(self):
            return schema_ddl

        def writer(self, schema, overwrite):
            return RecordingWriter(dict(self.options) | {"overwrite": overwrite})

    return Recording


@pytest.mark.parametrize(
    ("environment", "database"),
    [
        ("prod", "BASE"),
        ("PROD", "BASE_PROD"),
        ("prod ", "BASE_PROD "),
        ("Uat", "BASE_UAT"),
        ("", "BASE_"),
    ],
)
def test_resolves_target_database_from_environment(environment, database):
    assert get_target_database(environment) == database


def test_preactions_quote_values_and_deduplicate_deletes(spark):
    loads = [
        Load(FEED, FULL, "it's", "1"),
        Load(FEED, FULL, "it's", "2"),
        Load(FEED, INCR, "a", "B'1"),
    ]
    warehouse = ConnectorWarehouse(SparkConnector(spark, "any"), {}, "BASE")
    options = warehouse.write_options(FEED.target, [*loads, Load(FEED, FULL, None)])
    assert options["preactions"].split(";") == [
        "delete from BASE.SALES.tgt_shipments where batch_id='B''1' and data_src_nm='a'",
        "delete from BASE.SALES.tgt_shipments where data_src_nm='it''s'",
    ]


@pytest.mark.parametrize(
    ("table", "slice_name"),
    [
        (FEED.target, "a;b"),
        (FEED.target, "a\\"),
        (TableRef("SALES", "t --"), "a"),
        (TableRef(None, "t"), "a"),
    ],
)
def test_rejects_unsafe_names_in_delete_statements(spark, table, slice_name):
    warehouse = ConnectorWarehouse(SparkConnector(spark, "any"), {}, "BASE")
    with pytest.raises(LoadError):
        warehouse.write_options(table, [Load(FEED, FULL, slice_name)])


def shipments(spark, *values: tuple):
    columns = ("file_id", "data_src_nm", "batch_id", "del_flg")
    return frame(
        spark, "tgt_shipments", [dict(zip(columns, row, strict=True)) for row in values]
    )


def list_staging_folders(spark) -> list[Path]:
    return list(Path(get_shared_folder(spark)).glob("stage-*"))


def test_catalog_lake_resolves_tables_by_schema_and_prunes_partitions(spark, tmp_path):
    rows = [
        {"file_id": n, "data_src_nm": name, "batch_id": BATCH_ID}
        for n, name in enumerate([SLICE_NAME, "other"])
    ]
    published = frame(spark, "pub_shipments", rows)
    spark.sql(f"create database lake location '{tmp_path}'")
    published.write.partitionBy("data_src_nm", "batch_id").saveAsTable(
        "lake.pub_shipments"
    )
    lake = CatalogLake(spark)

    load = Load(FEED, INCR, SLICE_NAME, BATCH_ID)
    incoming = get_incoming_rows(lake, [load], published.schema)

    assert [row.file_id for row in incoming.collect()] == [0]
    assert (
        SLICE_NAME
        in get_executed_plan(incoming)
        .split("PartitionFilters")[1]
        .split("PushedFilters")[0]
    )
    assert (
        lake.schema(FEED.source) is not None
        and lake.schema(TableRef("elsewhere", "pub_shipments")) is None
    )


def test_lake_blocks_path_traversal_and_excludes_target_tables(spark, odd_folder):
    traversal_ref = TableRef(None, f"../{Path(odd_folder).name}/pub_visits")
    assert FolderLake(spark, odd_folder).schema(traversal_ref) is None
    assert (
        Dataset(spark, odd_folder).lake().schema(TableRef(None, "tgt_visits")) is None
    )
