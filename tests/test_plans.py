"""Compare select-list queries, which plain SQL cannot evaluate, against a brute-force reference model."""

from collections import Counter

import pytest

from lakeferry.audits.queries import (
    full_load_waste,
    primary_key_violations,
    reconcile_mapped_visits,
    stranded_target_rows,
    unreachable_rows,
)
from lakeferry.equivalent_sql import load_equivalent_sql
from lakeferry.forecasts.queries import backlog_time_estimate
from lakeferry.plans import queries
from lakeferry.sources.schemas import PUBLISHED_SCHEMAS, TARGET_SCHEMAS
from tests.brute_force import ReferenceModel
from tests.support import (
    arrow_schema,
    assert_same_rows,
    to_multiset,
    connect,
    group_rows,
    live,
    select_columns,
    to_row_dicts,
)


@pytest.fixture(scope="module")
def model(folder) -> ReferenceModel:
    return ReferenceModel(folder)


def get_visit_routes(model: ReferenceModel) -> list[dict]:
    return [
        route
        for route in model.routes.values()
        if route["usable"] and route["target_table"] == "tgt_visits"
    ]


def slices(model: ReferenceModel) -> dict[tuple, list[dict]]:
    """Group rows by table and slice name, excluding rows with a null slice name."""
    return {
        (table, slice_name): rows
        for table in PUBLISHED_SCHEMAS | TARGET_SCHEMAS
        for (slice_name,), rows in group_rows(
            model.tables[table], "data_src_nm"
        ).items()
        if slice_name is not None
    }


def test_mapping_routes(spark, folder, model):
    assert {route["usable"] for route in model.routes.values()} == {True, False}
    assert_same_rows(queries.mapping_routes(spark, folder), model.routes.values())


def test_mapped_projection(spark, folder, model):
    expected = [
        row | {"source_system": route["source_system"]}
        for route in get_visit_routes(model)
        for row in model.selected(route)
    ]
    assert expected
    assert_same_rows(queries.mapped_projection(spark, folder), expected)


def test_file_outcomes(spark, folder, model):
    rows_by_slice, expected = slices(model), []
    for row in model.pending():
        route = model.routes.get((row["source_system"], row["publish_tablename"]))
        outcome = {
            "status": "FAILED",
            "publish_count": 0,
            "target_table": "",
            "message": "",
        }
        if route:
            outcome |= {"target_table": route["target_table"], "message": "a reason"}
        if route and route["usable"]:
            row_count = len(
                rows_by_slice.get((route["source_table"], route["data_src_nm"]), [])
            )
            outcome |= {
                "status": "SUCCESS",
                "publish_count": row_count,
                "message": "File processed successfully",
            }
        expected.append(
            outcome
            | {
                "source_system": row["source_system"],
                "batch_id": row["parent_batch_id"],
                "conf_id": row["configuration_id"],
                "file_id": row["file_id"],
                "file_name": row["file_name"] and row["file_name"].partition(".")[0],
                "s3_path": "",
            }
        )
    actual = [
        (
            row | {"message": "a reason"}
            if row["status"] == "FAILED" and row["message"]
            else row
        )
        for row in to_row_dicts(queries.file_outcomes(spark, folder))
    ]
    assert_same_rows(actual, expected)


def test_load_dry_run(spark, folder, model):
    rows_by_slice, expected = slices(model), []
    for source, batch_id, table in group_rows(
        model.pending(), "source_system", "parent_batch_id", "publish_tablename"
    ):
        route = model.routes.get((source, table))
        if not route or not route["usable"]:
            continue
        target_rows = rows_by_slice.get(
            (route["target_table"], route["data_src_nm"]), []
        )
        published_rows = rows_by_slice.get((table, route["data_src_nm"]), [])
        deleted_count = sum(
            model.is_deleted(row, route, batch_id) for row in target_rows
        )
        appended_count = sum(
            route["load_mode"] == "FULL" or row["batch_id"] == batch_id
            for row in published_rows
        )
        expected.append(
            {
                "source_system": source,
                "batch_id": batch_id,
                "publish_tablename": table,
                "target_table": route["target_table"],
                "load_mode": route["load_mode"],
                "rows_before": len(target_rows),
                "deleted_rows": deleted_count,
                "publish_count": len(published_rows),
                "appended_rows": appended_count,
                "rows_after": len(target_rows) - deleted_count + appended_count,
                "empties_slice": bool(target_rows)
                and len(target_rows) - deleted_count + appended_count == 0,
            }
        )
    assert_same_rows(queries.load_dry_run(spark, folder), expected)


def test_unreachable_rows(spark, folder, model):
    routes_by_slice = group_rows(model.routes.values(), "source_table", "data_src_nm")

    def get_reason(table: str, row: dict) -> str | None:
        routes = (
            []
            if row["data_src_nm"] is None
            else routes_by_slice.get((table, row["data_src_nm"]), [])
        )
        modes = [route["load_mode"] for route in routes if route["usable"]]
        if not modes:
            return "UNUSABLE_MAPPING" if routes else "NO_MAPPING"
        return "NO_BATCH" if row["batch_id"] is None and "FULL" not in modes else None

    classified_rows = [
        row | {"source_table": table, "reason": get_reason(table, row)}
        for table in PUBLISHED_SCHEMAS
        for row in model.tables[table]
    ]
    group_columns = ("source_table", "data_src_nm", "reason")
    expected = [
        dict(
            zip(group_columns, key, strict=True),
            row_count=len(rows),
            files=len({row["file_id"] for row in rows} - {None}),
        )
        for key, rows in group_rows(classified_rows, *group_columns).items()
        if key[-1]
    ]
    assert_same_rows(unreachable_rows(spark, folder), expected)


def test_primary_key_violations(spark, folder, model):
    rows_by_slice, expected = slices(model), {}
    for config in model.tables["load_config"]:
        route = model.routes.get((config["source_system"], config["publish_tablename"]))
        if config["active_flag"] != "A" or config["primary_key"] is None or not route:
            continue
        if route["target_table"] not in TARGET_SCHEMAS:
            continue
        key_columns = config["primary_key"].replace(" ", "").lower()
        rows = rows_by_slice.get((route["target_table"], route["data_src_nm"]), [])
        is_valid_key = set(key_columns.split(",")) <= set(
            arrow_schema(route["target_table"]).names
        )
        counts = dict.fromkeys(["null_key_rows", "repeated_keys", "surplus_rows"])
        if is_valid_key:
            keys = [tuple(row[name] for name in key_columns.split(",")) for row in rows]
            key_counts = Counter(repr(key) for key in keys if None not in key)
            counts = {
                "null_key_rows": len(keys) - key_counts.total(),
                "repeated_keys": sum(count > 1 for count in key_counts.values()),
                "surplus_rows": key_counts.total() - len(key_counts),
            }
        expected[route["source_system"], route["source_table"], key_columns] = (
            counts
            | {
                "source_system": route["source_system"],
                "publish_tablename": route["source_table"],
                "key_columns": key_columns,
                "valid_key": is_valid_key,
                "slice_rows": len(rows),
            }
        )
    assert any(row["repeated_keys"] for row in expected.values())
    assert_same_rows(primary_key_violations(spark, folder), expected.values())


def test_reconcile_mapped_visits(spark, folder, model):
    rows_by_slice, expected = slices(model), []
    for route in get_visit_routes(model):
        published = group_rows(live(model.selected(route)), "batch_id")
        target = group_rows(
            live(rows_by_slice.get(("tgt_visits", route["data_src_nm"]), [])),
            "batch_id",
        )
        expected += [
            {
                "source_system": route["source_system"],
                "data_src_nm": route["data_src_nm"],
                "batch_id": batch[0],
                "published_rows": len(published.get(batch, [])),
                "target_rows": len(target.get(batch, [])),
                "identical": to_multiset(published.get(batch, []))
                == to_multiset(target.get(batch, [])),
            }
            for batch in published | target
        ]
    assert_same_rows(reconcile_mapped_visits(spark, folder), expected)


def test_full_load_waste(spark, folder, model):
    rows_by_slice, expected = slices(model), []
    for route in model.routes.values():
        subject = route["source_table"].removeprefix("pub_")
        if (
            not route["usable"]
            or route["load_mode"] != "FULL"
            or route["target_table"] != f"tgt_{subject}"
        ):
            continue
        published = group_rows(live(model.selected(route)), "batch_id")
        target = group_rows(
            live(rows_by_slice.get((route["target_table"], route["data_src_nm"]), [])),
            "batch_id",
        )
        matching = [
            batch
            for batch in published
            if to_multiset(published[batch]) == to_multiset(target.get(batch, []))
        ]
        total, unchanged = (
            sum(len(published[batch]) for batch in batches)
            for batches in (published, matching)
        )
        if published or target:
            expected.append(
                {
                    "subject": subject,
                    "source_system": route["source_system"],
                    "data_src_nm": route["data_src_nm"],
                }
                | {"published_rows": total, "unchanged_rows": unchanged}
                | {"changed_batches": len(published | target) - len(matching)}
                | {"unchanged_share": unchanged / total if total else None}
            )
    assert expected
    assert_same_rows(full_load_waste(spark, folder), expected)


def test_stranded_target_rows(spark, folder, model):
    rows_by_slice = slices(model)
    routes_by_slice = group_rows(
        (route for route in model.routes.values() if route["usable"]),
        "target_table",
        "data_src_nm",
    )

    def get_reason(
        table: str, slice_name: str | None, batch_id: str | None
    ) -> str | None:
        routes = (
            [] if slice_name is None else routes_by_slice.get((table, slice_name), [])
        )
        if not routes or any(route["load_mode"] == "FULL" for route in routes):
            return None if routes else "NO_MAPPING"
        if batch_id is None:
            return "NO_BATCH"
        published_rows = (
            row
            for route in routes
            for row in rows_by_slice.get((route["source_table"], slice_name), [])
        )
        return (
            None
            if any(row["batch_id"] == batch_id for row in published_rows)
            else "NOT_IN_LAKE"
        )

    summary = select_columns(
        model.summary(),
        "target_table",
        "data_src_nm",
        "batch_id",
        "row_count",
        "marked_rows",
    )
    classified_rows = [
        row
        | {
            "reason": get_reason(
                row["target_table"], row["data_src_nm"], row["batch_id"]
            )
        }
        for row in summary
    ]
    expected = [row for row in classified_rows if row["reason"]]
    assert {row["reason"] for row in expected} == {
        "NO_MAPPING",
        "NO_BATCH",
        "NOT_IN_LAKE",
    }
    assert_same_rows(stranded_target_rows(spark, folder), expected)


def test_backlog_time_estimate(spark, folder, model):
    rows_by_slice, loads = slices(model), []
    regression_rows = to_row_dicts(
        connect(folder).sql(load_equivalent_sql("load_time_model")).to_arrow_table()
    )
    regressions = group_rows(regression_rows, "source_system", "target_table")
    for source, _, table in group_rows(
        model.pending(), "source_system", "parent_batch_id", "publish_tablename"
    ):
        if (route := model.routes.get((source, table))) and route["usable"]:
            loads.append(
                route
                | {"rows": len(rows_by_slice.get((table, route["data_src_nm"]), []))}
            )

    expected = []
    for (source, target), target_loads in group_rows(
        loads, "source_system", "target_table"
    ).items():
        row_counts = [load["rows"] for load in target_loads]
        (regression,) = regressions.get(
            (source, target), [{"base_seconds": None, "max_rows": None}]
        )
        seconds = None
        if regression["base_seconds"] is not None:
            seconds = sum(
                max(0.0, regression["base_seconds"] + regression["seconds_per_row"] * n)
                for n in row_counts
            )
        expected.append(
            {
                "source_system": source,
                "target_table": target,
                "pending_loads": len(row_counts),
            }
            | {"publish_count": max(row_counts), "estimated_seconds": seconds}
            | {
                "extrapolated": (
                    None
                    if regression["max_rows"] is None
                    else max(row_counts) > regression["max_rows"]
                )
            }
        )
    assert any(row["estimated_seconds"] for row in expected)
    assert_same_rows(backlog_time_estimate(spark, folder), expected)
