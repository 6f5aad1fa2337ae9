"""Brute-force reference implementation of replication that applies loads sequentially to Python lists."""

from datetime import date, datetime, time
from functools import cached_property

import duckdb
import pyarrow as pa

from lakeferry.equivalent_sql import load_equivalent_sql
from lakeferry.sources.schemas import PUBLISHED_SCHEMAS, SCHEMAS, TARGET_SCHEMAS
from tests.support import arrow_schema, connect, group_rows


def nulls_last(*values) -> list:
    return [(value is None, value) for value in values]


class ReferenceModel:
    """An in-memory dataset. `load` mutates its target tables, and `run` also updates its journal."""

    def __init__(self, folder: str):
        self.max_shrink: float | None = None
        self._last_pending: tuple[pa.Table, list[dict]] | None = None
        self._duck = connect(folder)
        self.tables = {name: self._rows(f"select * from {name}") for name in SCHEMAS}

    def _rows(self, sql: str, *parameters) -> list[dict]:
        table = self._duck.sql(sql, params=list(parameters)).to_arrow_table()
        return table.rename_columns(
            [name.lower() for name in table.column_names]
        ).to_pylist()

    def _columns(self, select_list: str, table: str) -> list[tuple]:
        relation = self._duck.sql(f"select {select_list} from {table}")
        return [
            (name.lower(), str(dtype))
            for name, dtype in zip(relation.columns, relation.types, strict=True)
        ]

    def _is_usable(self, route: dict) -> bool:
        if route["load_mode"] == "INVALID" or route["source_columns"] is None:
            return False
        if (
            route["source_table"] not in PUBLISHED_SCHEMAS
            or route["target_table"] not in TARGET_SCHEMAS
        ):
            return False
        try:
            projected_schema = self._columns(
                route["source_columns"], route["source_table"]
            )
        except duckdb.Error:
            return False
        return projected_schema == self._columns("*", route["target_table"])

    @cached_property
    def routes(self) -> dict[tuple, dict]:
        return {
            (route["source_system"], route["source_table"]): route
            | {"usable": self._is_usable(route)}
            for route in self._rows(load_equivalent_sql("chosen_mappings"))
        }

    def pending(self) -> list[dict]:
        journal = pa.Table.from_pylist(
            self.tables["ingestion_log"], arrow_schema("ingestion_log")
        )
        if self._last_pending is None or not journal.equals(self._last_pending[0]):
            self._duck.from_arrow(journal).create_view("ingestion_log")
            self._last_pending = journal, self._rows(
                load_equivalent_sql("pending_files")
            )
        return self._last_pending[1]

    def selected(self, route: dict, batch_id: str | None = None) -> list[dict]:
        """Apply the route's select list to its source slice, optionally filtered to one batch."""
        subquery = f"(from {route['source_table']} where data_src_nm = $1 and ($2 is null or batch_id = $2))"
        return self._rows(
            f"select {route['source_columns']} from {subquery}",
            route["data_src_nm"],
            batch_id,
        )

    def is_deleted(self, row: dict, route: dict, batch_id: str) -> bool:
        if route["data_src_nm"] is None or row["data_src_nm"] != route["data_src_nm"]:
            return False
        is_purged = route["load_mode"] == "INCR_PURGE" and row["del_flg"] == "1"
        return route["load_mode"] == "FULL" or row["batch_id"] == batch_id or is_purged

    def load(
        self,
        source: str,
        table: str | None,
        batch_id: str | None,
        mode: str | None = None,
    ) -> dict:
        route = self.routes.get(
            (source, table),
            {"usable": False, "target_table": None, "load_mode": "UNMAPPED"},
        )
        report = {
            "source_system": source,
            "publish_tablename": table,
            "target_table": route["target_table"],
            "load_mode": route["load_mode"],
        }
        failure_report = report | {
            "status": "FAILED",
            "publish_count": 0,
            "deleted_rows": 0,
            "appended_rows": 0,
        }
        if not route["usable"]:
            return failure_report
        route = route | {"load_mode": mode or route["load_mode"]}
        existing_rows = self.tables[route["target_table"]]
        retained_rows = [
            row for row in existing_rows if not self.is_deleted(row, route, batch_id)
        ]
        appended_rows = self.selected(
            route, None if route["load_mode"] == "FULL" else batch_id
        )
        if self.max_shrink is not None:
            slice_size = sum(
                row["data_src_nm"] == route["data_src_nm"] for row in existing_rows
            )
            if (
                len(existing_rows) - len(retained_rows) - len(appended_rows)
                > self.max_shrink * slice_size
            ):
                return failure_report
        self.tables[route["target_table"]] = retained_rows + appended_rows
        count_sql = (
            f"select count(*) as n from {route['source_table']} where data_src_nm = ?"
        )
        return report | {
            "status": "SUCCESS",
            "publish_count": self._rows(count_sql, route["data_src_nm"])[0]["n"],
            "deleted_rows": len(existing_rows) - len(retained_rows),
            "appended_rows": len(appended_rows),
        }

    def run(
        self, source: str, batch_id: str, pending: list[dict] | None = None
    ) -> list[dict]:
        """Run the job once on the currently pending rows, or on an earlier `pending` snapshot."""
        pending = self.pending() if pending is None else pending
        rows = [
            row
            for row in pending
            if (row["source_system"], row["parent_batch_id"]) == (source, batch_id)
        ]
        tables = sorted({row["publish_tablename"] for row in rows}, key=nulls_last)
        reports = {table: self.load(source, table, batch_id) for table in tables}
        journal_updates = {
            file_id: self._entry(file_rows, reports)
            for (file_id,), file_rows in group_rows(rows, "file_id").items()
        }
        for row in self.tables["ingestion_log"]:
            if (row["data_source"], row["batch_id"]) == (source, batch_id):
                row.update(journal_updates.get(row["file_id"], {}))
        return list(reports.values())

    def run_backlog(self) -> None:
        for batch_id, source in sorted(
            group_rows(self.pending(), "parent_batch_id", "source_system")
        ):
            self.run(source, batch_id)

    @staticmethod
    def _entry(pending: list[dict], reports: dict) -> dict:
        outcomes = []
        for row in pending:
            report = reports[row["publish_tablename"]]
            target = "" if report["load_mode"] == "UNMAPPED" else report["target_table"]
            outcomes.append(
                (
                    row["configuration_id"],
                    target,
                    report["publish_count"],
                    report["status"],
                )
            )
        _, target, count, _ = min(outcomes, key=lambda outcome: nulls_last(*outcome))
        failed = any(status == "FAILED" for *_, status in outcomes)
        return {
            "target_status": "FAILED" if failed else "SUCCESS",
            "target_location": target,
            "target_record_count": count,
            "target_message": (
                "File processing failed" if failed else "File processed successfully"
            ),
            "target_completed_at": datetime.combine(date.today(), time()),
        }

    def summary(self) -> list[dict]:
        return [
            {
                "target_table": table,
                "data_src_nm": slice_name,
                "batch_id": batch_id,
                "row_count": len(rows),
                "marked_rows": sum(row["del_flg"] == "1" for row in rows),
                "files": len({row["file_id"] for row in rows} - {None}),
            }
            for table in TARGET_SCHEMAS
            for (slice_name, batch_id), rows in group_rows(
                self.tables[table], "data_src_nm", "batch_id"
            ).items()
        ]
