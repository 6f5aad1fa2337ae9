"""Building a `Deployment` from a TOML file. `lakeferry.example.toml` shows every setting."""

import json
import tomllib
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from lakeferry.jobs.deployment import Deployment
from lakeferry.model import BASE_DATABASE
from lakeferry.sinks.bulk_load import BulkLoadConnector
from lakeferry.sinks.database_control import DatabaseControl
from lakeferry.sinks.external import (
    ConnectorWarehouse,
    SparkConnector,
    build_connection_options,
)
from lakeferry.sinks.lake_control import LakeControlStore
from lakeferry.sinks.parquet_table import ParquetTable
from lakeferry.sinks.warehouse import ParquetWarehouse, Warehouse
from lakeferry.sources.control import ControlStore
from lakeferry.sources.database import Database
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.lake import CatalogLake, FolderLake

Settings = Mapping[str, Any]


def read_settings(path: str) -> Settings:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def open_deployment(spark: SparkSession, settings: Settings) -> Deployment:
    """Build a deployment from `settings`. If no lake folder is set, published tables are read from the catalog."""
    lake_folder = settings.get("lake", {}).get("folder")
    return Deployment(
        spark,
        _create_control_store(spark, settings.get("control", {})),
        FolderLake(spark, lake_folder) if lake_folder else CatalogLake(spark),
        _create_warehouse_factory(spark, settings.get("warehouse", {})),
        settings.get("base_database", BASE_DATABASE),
        settings.get("max_shrink"),
    )


def _read_credentials(section: Settings) -> dict[str, str]:
    """Read credentials from a platform-provided JSON file, which keeps secrets out of the config file."""
    if "secret_file" not in section:
        return {}
    return json.loads(Path(section["secret_file"]).read_text(encoding="utf-8"))


def _jdbc_properties(section: Settings) -> dict[str, str]:
    return section.get("options", {}) | _read_credentials(section)


def _create_control_store(spark: SparkSession, section: Settings) -> ControlStore:
    if "url" in section:
        database = Database(spark, section["url"], _jdbc_properties(section))
        return DatabaseControl(database, **section.get("tables", {}))
    if "folder" in section and "journal" in section:
        return LakeControlStore(
            Dataset(spark, section["folder"]), ParquetTable(spark, section["journal"])
        )
    raise ValueError("[control] needs either url, or folder and journal")


def _create_warehouse_factory(
    spark: SparkSession, section: Settings
) -> Callable[[str], Warehouse]:
    if "connector" in section:
        options = section.get("options", {}) | build_connection_options(
            _read_credentials(section)
        )
        return partial(
            ConnectorWarehouse, SparkConnector(spark, section["connector"]), options
        )
    if "url" in section and "copy_statement" in section:
        connector = BulkLoadConnector(spark, section["copy_statement"])
        options, url = _jdbc_properties(section), section["url"]
        return lambda name: ConnectorWarehouse(
            connector, options | {"url": url.replace("{database}", name)}
        )
    if "folder" in section:
        return partial(ParquetWarehouse, spark, section["folder"])
    raise ValueError(
        "[warehouse] needs a connector, a url with a copy_statement, or a folder"
    )
