"""Tests for the CLI, from deployment setup to batch rollback."""

import json
from pathlib import Path

import pytest

from lakeferry import cli
from lakeferry.config import open_deployment, read_settings
from lakeferry.model import FULL, Feed, Load, TableRef
from lakeferry.plans.parameters import REQUIRED_PROPERTIES
from lakeferry.registry import get_all_queries
from lakeferry.runtime import create_local_dataframe
from lakeferry.sinks.parquet_table import ParquetTable
from lakeferry.sources.lake import CatalogLake
from lakeferry.sources.schemas import CONTROL_SCHEMAS
from tests.support import write_rows, write_tables
from tests.test_failures import make_pending_tables


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def write_config(tmp_path: Path, tables_path: str) -> str:
    config_path = tmp_path / "site.toml"
    config_path.write_text(f"""
        base_database = "SALES"
        outcome_log = "{tmp_path}/outcomes"
        lake = {{ folder = "{tables_path}" }}
        control = {{ folder = "{tables_path}", journal = "{tmp_path}/journal" }}
        warehouse = {{ folder = "{tmp_path}/warehouse" }}
        """)
    return str(config_path)


def test_deployment_lifecycle(spark, tmp_path):
    files = [
        ("a", "1", "5"),
        ("b", "1", "6"),
        ("a", "2", "7"),
        ("b", "2", "seven"),
        ("b", "3", "8"),
    ]
    workflow_run = {
        "run_id": 1,
        "source_system": "a",
        "batch_id": "1",
        "environment": "dev",
    }
    tables_path = write_tables(
        tmp_path / "tables",
        make_pending_tables(files) | {"workflow_runs": [workflow_run]},
    )
    config_path = write_config(tmp_path, tables_path)

    def run_cli(*args: str) -> tuple[int, list[int]]:
        exit_code = cli.main([*args, "--config", config_path, "--environment", "dev"])
        target_df = ParquetTable(
            spark, f"{tmp_path}/warehouse/SALES_DEV/tgt_shipments"
        ).read()
        return exit_code, sorted(row.file_id for row in target_df.collect())

    assert run_cli("setup", "--tables", tables_path) == (0, [])
    assert run_cli(
        "replicate", "--source-system", "a", "--batch", "1", "--run-id", "1"
    ) == (0, [0])
    assert run_cli("setup", "--tables", tables_path) == (0, [0])
    assert run_cli("nightly", "--batch", "1", "--run-id", "2") == (0, [0, 1])
    assert run_cli("drain", "--run-id", "3") == (cli.EXIT_LOADS_FAILED, [0, 1, 2])
    assert run_cli("backlog", "--run-id", "4") == (cli.EXIT_LOADS_FAILED, [0, 1, 2, 4])
    assert run_cli("rollback", "--source-system", "a", "--batch", "1") == (0, [1, 2, 4])
    assert run_cli(
        "follow", "--tables", tables_path, "--checkpoint", f"{tmp_path}/follow"
    ) == (0, [0, 1, 2, 4])
    assert run_cli("initial-load") == (cli.EXIT_LOADS_FAILED, [0, 1, 2, 4])

    failures = (
        spark.read.parquet(f"{tmp_path}/outcomes")
        .filter("status = 'FAILED'")
        .select("run_id", "file_id")
    )
    assert sorted(map(tuple, failures.collect())) == [(3, 3), (4, 3)]


def test_workflow_and_repair_support_arbitrary_schemas(spark, tmp_path):
    tables = make_pending_tables([("a", "1", "5")])
    tables["load_config"][0]["publish_tablename"] = "prices"
    tables["replicate_map"][0] |= {
        "source_table": "prices",
        "target_table": "net_prices",
        "truncate_load_flag": "Y",
    }
    tables["replicate_map"][0][
        "source_columns"
    ] = "cents - 1 AS cents, data_src_nm, batch_id, del_flg"
    run = dict.fromkeys(REQUIRED_PROPERTIES, "") | {
        "source_system": "a",
        "batch_id": "1",
        "environment": "prod",
    }
    tables["workflow_runs"] = [
        run | {"run_id": 1},
        run | {"run_id": 2, "secret_name": None},
    ]
    tables_path = write_tables(tmp_path / "tables", tables)
    schema = "cents int, data_src_nm string, batch_id string, del_flg string"
    create_local_dataframe(
        spark, [(100, "a", "1", "0"), (200, "a", "2", "0")], schema
    ).write.parquet(f"{tables_path}/prices.parquet")
    create_local_dataframe(spark, [], schema).write.parquet(
        f"{tables_path}/net_prices.parquet"
    )
    config_args = ["--config", write_config(tmp_path, tables_path)]
    prod_args = ["--environment", "prod"]
    target = ParquetTable(spark, f"{tmp_path}/warehouse/SALES/net_prices")

    def run_and_read_cents(*args: str) -> list[int]:
        assert cli.main([*args, *config_args]) == 0
        return sorted(row.cents for row in target.read().collect())

    assert run_and_read_cents("setup", "--tables", tables_path, *prod_args) == []
    for run_id, expected_error in {"2": "secret_name", "3": "no workflow run"}.items():
        with pytest.raises(ValueError, match=expected_error):
            run_and_read_cents("workflow", "--tables", tables_path, "--run-id", run_id)
    assert run_and_read_cents("workflow", "--tables", tables_path, "--run-id", "1") == [
        99,
        199,
    ]

    target.overwrite(
        create_local_dataframe(
            spark, [(99, "a", "1", "0"), (7, "a", "2", "0")], schema
        ),
        ["a"],
    )
    assert run_and_read_cents("repair", *prod_args) == [99, 199]


def test_watch_resumes_from_checkpoint(spark, tmp_path):
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("tables", "output", "checkpoint")
    ]
    for file_id in (1, 2):
        record = {
            "source_system": "a",
            "batch_id": "1",
            "file_id": file_id,
            "run_id": 1,
            "status": "SUCCESS",
        }
        write_rows(
            tmp_path / f"tables/load_results.parquet/{file_id}.parquet",
            "load_results",
            [record],
        )
        assert cli.main(["watch", "file-status", *path_args]) == 0
    assert sorted(
        row.file_id
        for row in ParquetTable(spark, f"{tmp_path}/output").read().collect()
    ) == [1, 2]


def test_rejects_missing_required_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "replicate",
                "--config",
                "site.toml",
                "--environment",
                "prod",
                "--batch",
                "1",
            ]
        )
    assert "--source-system" in capsys.readouterr().err


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_query_writes_results(spark, odd_folder, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "load_plan",
                "--tables",
                odd_folder,
                "--output",
                f"{tmp_path}/plan",
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/plan").count()
        == get_all_queries()["load_plan"](spark, odd_folder).count()
    )


def test_catalog_control_database_and_connector_settings(spark, tmp_path):
    # These are fake test credentials.
    (tmp_path / "secret.json").write_text(
        json.dumps({"username": "loader", "password": "not-a-password"})
    )
    deployment = open_deployment(
        spark,
        {
            "control": {
                "url": "jdbc:postgresql://control.invalid/db",
                "tables": {"file_log": "ops.files"},
            },
            "warehouse": {
                "connector": "any",
                "secret_file": str(tmp_path / "secret.json"),
            },
        },
    )
    table = TableRef("S", "t")
    options = deployment.warehouse("qa").write_options(
        table, [Load(Feed(table, table), FULL, "a")]
    )

    assert (
        isinstance(deployment.lake, CatalogLake)
        and deployment.control.file_log == "ops.files"
    )
    assert (options["dbtable"], options["sfuser"]) == ("BASE_QA.S.t", "loader")
    assert "not-a-password" not in repr(deployment)


def test_jdbc_bulk_load_settings(spark, odd_folder):
    deployment = open_deployment(
        spark,
        {
            "control": {"folder": odd_folder, "journal": "unused"},
            "warehouse": {
                "url": "jdbc:postgresql://warehouse.invalid/{database}",
                "copy_statement": "copy",
            },
        },
    )
    options = deployment.warehouse("qa").write_options(TableRef("S", "t"), [])
    assert (options["url"], options["dbtable"]) == (
        "jdbc:postgresql://warehouse.invalid/BASE_QA",
        "S.t",
    )


def test_reads_example_settings():
    settings = read_settings(str(Path(__file__).parents[1] / "lakeferry.example.toml"))
    assert {"lake", "control", "warehouse"} <= settings.keys()
