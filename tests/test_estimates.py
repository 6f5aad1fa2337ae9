"""Validate digests, sketches, samples and the missing-key screen against exact results."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lakeferry.audits import queries
from lakeferry.audits.estimates import estimate_distinct_keys
from lakeferry.audits.key_screen import KeySummary
from lakeferry.monitoring.queries import replication_latency_percentiles
from lakeferry.operators.compare import compute_digests
from lakeferry.sources.dataset import Dataset
from tests.brute_force import ReferenceModel
from tests.support import (
    assert_same_rows,
    to_multiset,
    configured,
    get_executed_plan,
    frame,
    group_rows,
    live,
    select_columns,
    to_row_dicts,
)

KEY = ("data_src_nm", "shipment_id", "line_no")


@pytest.fixture(scope="module")
def tables(folder) -> dict[str, list[dict]]:
    return ReferenceModel(folder).tables


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_digests_match_iff_row_multisets_match(spark, folder, tables):
    published, target = (
        group_rows(tables[name], "data_src_nm", "batch_id")
        for name in ("pub_accounts", "tgt_accounts")
    )
    result = group_rows(
        to_row_dicts(queries.reconcile_fingerprints(spark, folder)),
        "data_src_nm",
        "batch_id",
    )

    assert result.keys() == published.keys() | target.keys()
    assert {row["identical"] for (row,) in result.values()} == {True, False}
    for group_key, (row,) in result.items():
        sides = {
            "published": published.get(group_key, []),
            "target": target.get(group_key, []),
        }
        assert row["identical"] == (
            to_multiset(sides["published"]) == to_multiset(sides["target"])
        )
        assert row["identical"] == (row["published_digest"] == row["target_digest"])
        for side, rows in sides.items():
            assert row[f"{side}_rows"] == len(rows) and (
                row[f"{side}_digest"] is None
            ) == (not rows)


def test_digests_distinguish_similar_inputs(spark):
    cases = [
        [{}],
        [{}, {}],
        [{}, {}, {}],
        [{"account_name": ""}],
        [{"account_type": ""}],
        [{"account_name": "ab", "account_type": "c"}],
        [{"account_name": "a", "account_type": "bc"}],
        [{"address": {}}],
        [{"address": {"street": "a"}}],
        [{"address": {"city": "a"}}],
        *(
            [{"segments": segments}]
            for segments in (
                [],
                [None],
                [""],
                ["null"],
                ["a", "b"],
                ["b", "a"],
                ['a","b'],
            )
        ),
        [{"account_id": 1, "file_id": 1}, {"account_id": 2, "file_id": 2}],
        [{"account_id": 1, "file_id": 2}, {"account_id": 2, "file_id": 1}],
    ]
    digests = {
        compute_digests(frame(spark, "pub_accounts", rows), []).first().digest
        for rows in cases
    }
    assert len(digests) == len(cases)


def test_key_estimates(spark, folder, tables):
    published, target = (
        group_rows(
            (
                row
                for row in tables[name]
                if None not in (row["shipment_id"], row["line_no"])
            ),
            "data_src_nm",
        )
        for name in ("pub_shipments", "tgt_shipments")
    )
    result = group_rows(
        to_row_dicts(queries.approx_key_reconcile(spark, folder)), "data_src_nm"
    )

    assert result.keys() == published.keys() | target.keys()
    for slice_key, (row,) in result.items():
        sides = {
            "published": published.get(slice_key, []),
            "target": target.get(slice_key, []),
        }
        assert [row["published_rows"], row["target_rows"]] == [
            len(rows) for rows in sides.values()
        ]
        for side, rows in (
            sides | {"all": sides["published"] + sides["target"]}
        ).items():
            assert_close(row[f"{side}_keys"], len(group_rows(rows, *KEY)))


def test_key_estimates_above_sketch_exact_threshold(spark):
    published = spark.range(600_000).withColumn("data_src_nm", lit("a"))
    target = published.withColumn("id", col("id") + 100_000)
    (row,) = estimate_distinct_keys(published, target, ["id"]).collect()
    assert_close(row.published_keys, 600_000)
    assert_close(row.all_keys, 700_000)


def test_column_profile(spark, folder, tables):
    expected = {
        (table, slice_name, column): [row[column] for row in rows]
        for table in ("pub_shipments", "tgt_shipments")
        for (slice_name,), rows in group_rows(tables[table], "data_src_nm").items()
        for column in list(rows[0])[:8]
    }
    result = group_rows(
        to_row_dicts(queries.column_profile(spark, folder)),
        "table_name",
        "data_src_nm",
        "column_name",
    )

    assert result.keys() == expected.keys()
    for key, (row,) in result.items():
        assert (row["row_count"], row["null_count"]) == (
            len(expected[key]),
            expected[key].count(None),
        )
        assert_close(row["distinct_values"], len(set(expected[key]) - {None}))


def test_sampled_reconcile_is_uniform_and_exact_for_sampled_ids(spark, folder, tables):
    result = to_row_dicts(queries.sampled_reconcile(spark, folder))
    sampled_ids = {row["shipment_id"] for row in result}

    all_rows = tables["pub_shipments"] + tables["tgt_shipments"]
    for rows in [
        all_rows,
        *group_rows(all_rows, "data_src_nm").values(),
        *group_rows(all_rows, "batch_id").values(),
    ]:
        ids = {row["shipment_id"] for row in rows} - {None}
        assert (
            abs(len(ids & sampled_ids) - 0.1 * len(ids))
            <= 1.5 * math.sqrt(len(ids)) + 1
        )

    by_id = [
        group_rows(live(tables[name]), "shipment_id")
        for name in ("pub_shipments", "tgt_shipments")
    ]
    expected = []
    for shipment_id in sampled_ids:
        published, target = (side.get((shipment_id,), []) for side in by_id)
        expected.append(
            {
                "shipment_id": shipment_id,
                "identical": to_multiset(published) == to_multiset(target),
            }
            | {"published_rows": len(published), "target_rows": len(target)}
        )
    assert sampled_ids and None not in sampled_ids
    assert_same_rows(result, expected)


def test_key_screen_has_no_false_positives_and_high_recall(spark, folder, tables):
    target_by_key = group_rows(tables["tgt_shipments"], *KEY)
    missing = to_multiset(
        select_columns(rows, *KEY)[0]
        | {
            "published_rows": len(rows),
            "first_batch": min(
                {row["batch_id"] for row in rows} - {None}, default=None
            ),
        }
        for key, rows in group_rows(live(tables["pub_shipments"]), *KEY).items()
        if None not in key and key not in target_by_key
    )
    detected = to_multiset(queries.missing_key_screen(spark, folder))

    assert detected and not detected - missing
    assert len(missing - detected) <= max(0.03 * len(missing), 5)


def test_key_summary_finds_same_keys_without_broadcast(spark, odd_folder, tmp_path):
    published, target = Dataset(spark, odd_folder).pair("shipments")
    summary = KeySummary.build(target, KEY, str(tmp_path))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        missing_df = summary.missing_keys(published, broadcast_limit=0)
        assert "Broadcast" not in get_executed_plan(missing_df)
    assert to_multiset(missing_df) == to_multiset(summary.missing_keys(published)) != {}


def test_key_summary_is_compact_and_reusable(spark, sample_root, tmp_path):
    target = Dataset(spark, str(sample_root / "sf0.1"))["tgt_shipments"]
    KeySummary.build(target, KEY, f"{tmp_path}/summary")
    keys = pq.read_table(sample_root / "sf0.1/tgt_shipments.parquet", columns=list(KEY))
    pq.write_table(keys, tmp_path / "keys.parquet")

    summary_bytes = sum(
        file.stat().st_size
        for file in Path(tmp_path, "summary").rglob("*")
        if file.is_file()
    )
    assert summary_bytes < (tmp_path / "keys.parquet").stat().st_size
    assert KeySummary(spark, f"{tmp_path}/summary").missing_keys(target).isEmpty()


def test_latency_percentiles(spark, folder, tables):
    arrivals = group_rows(
        tables["file_log"], "source_system", "parent_batch_id", "file_id"
    )
    latencies = {}
    for file_key, records in group_rows(
        tables["load_results"], "source_system", "batch_id", "file_id"
    ).items():
        received_times = [
            row["received_at"]
            for row in arrivals.get(file_key, [])
            if row["received_at"]
        ]
        success_times = [
            max(record["finished_at"] for record in run)
            for run in group_rows(records, "run_id").values()
            if all(record["status"] == "SUCCESS" for record in run)
        ]
        if received_times and success_times:
            latencies.setdefault(file_key[0], []).append(
                (min(success_times) - min(received_times)).total_seconds()
            )
    result = replication_latency_percentiles(spark, folder).collect()

    assert sorted(row.source_system for row in result) == sorted(latencies)
    for row in result:
        seconds = sorted(latencies[row.source_system])
        assert (row.files, row.max_seconds) == (len(seconds), seconds[-1])
        for quantile, value in {
            0.5: row.p50_seconds,
            0.9: row.p90_seconds,
            0.99: row.p99_seconds,
        }.items():
            ranks = (
                math.floor((quantile - 0.005) * row.files),
                math.ceil((quantile + 0.005) * row.files) + 1,
            )
            lower_bound, upper_bound = (
                seconds[min(max(rank, 1), row.files) - 1] for rank in ranks
            )
            assert lower_bound <= value <= upper_bound
