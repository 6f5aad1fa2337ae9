"""Evaluate the forecast models on holdout batches."""

from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest

from lakeferry.forecasts.queries import expected_file_rows, file_failure_risk
from lakeferry.scenario import FIRST_UNSEEN_BATCH
from lakeferry.sources.schemas import PUBLISHED_SCHEMAS
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect,
    group_rows,
    select_columns,
    to_row_dicts,
    write_tables,
)

FILE_KEY = ("source_system", "batch_id", "file_id")


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    negatives = sorted(
        score for score, label in zip(scores, labels, strict=True) if not label
    )
    positives = [score for score, label in zip(scores, labels, strict=True) if label]
    return fmean(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ) / (2 * len(negatives))


def get_labelled_files(folder: str) -> list[dict]:
    files = []
    for records in group_rows(
        to_row_dicts(connect(folder).table("load_results").to_arrow_table()), *FILE_KEY
    ).values():
        runs = group_rows(records, "run_id")
        files.append(
            select_columns(records, *FILE_KEY)[0]
            | {"failed": any(row["status"] != "SUCCESS" for row in runs[min(runs)])}
        )
    return files


def get_files_with_row_counts(folder: str) -> list[dict]:
    connection = connect(folder)
    published = (
        connection.table(name)["file_id"].to_arrow_table() for name in PUBLISHED_SCHEMAS
    )
    rows_by_file = group_rows(
        (row for table in published for row in to_row_dicts(table)), "file_id"
    )
    sort_columns = ("parent_batch_id", "pattern_name", "file_bytes")
    valid_files = [
        file
        for file in select_columns(
            to_row_dicts(connection.table("file_log").to_arrow_table()),
            *sort_columns,
            "file_id"
        )
        if None not in file.values() and file["file_bytes"] > 0
    ]
    return [
        min(entries, key=lambda file: list(file.values()))
        | {"actual_rows": len(rows_by_file[key])}
        for key, entries in group_rows(valid_files, "file_id").items()
        if key in rows_by_file
    ]


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", 0.0), ("sf0.1", 0.03)])
def test_risk_holdout_auc_exceeds_source_failure_rate_baseline(
    spark, sample_root, scale, margin
):
    folder = str(sample_root / scale)
    training_by_source = group_rows(
        (
            file
            for file in get_labelled_files(folder)
            if file["batch_id"] < FIRST_UNSEEN_BATCH
        ),
        "source_system",
    )
    failure_rates = {
        source: fmean(file["failed"] for file in files)
        for (source,), files in training_by_source.items()
    }

    result = file_failure_risk(spark, folder).collect()

    labels = [row.failed for row in result]
    baseline_auc = area_under_curve(
        [failure_rates[row.source_system] for row in result], labels
    )
    assert (
        area_under_curve([row.risk for row in result], labels) > baseline_auc + margin
    )


def test_risk_scores_edge_case_files_without_label_leakage(spark, odd_folder, tmp_path):
    tables = make_edge_case_tables(seed=1)
    tables["load_results"] = [
        row | {"status": "FAILED"} if row["batch_id"] >= FIRST_UNSEEN_BATCH else row
        for row in reversed(tables["load_results"])
    ]
    result = file_failure_risk(spark, odd_folder)
    relabelled_result = file_failure_risk(spark, write_tables(tmp_path, tables))

    holdout_files = [
        file
        for file in get_labelled_files(odd_folder)
        if file["batch_id"] >= FIRST_UNSEEN_BATCH
    ]
    assert_same_rows(result.drop("risk"), holdout_files)
    risks = sorted(result.drop("failed").collect())
    assert all(0 < row.risk < 1 for row in risks)
    assert sorted(relabelled_result.drop("failed").collect()) == risks


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    tables = make_edge_case_tables(seed=1)
    tables["load_results"] = [
        row | {"batch_id": FIRST_UNSEEN_BATCH} for row in tables["load_results"]
    ]
    tables["file_log"] = [
        row | {"parent_batch_id": FIRST_UNSEEN_BATCH} for row in tables["file_log"]
    ]
    folder = write_tables(tmp_path, tables)

    assert {row.risk for row in file_failure_risk(spark, folder).collect()} == {0.5}
    assert {
        row.expected_rows for row in expected_file_rows(spark, folder).collect()
    } == {0.0}


def test_row_count_forecast_covers_holdout_files(spark, folder):
    result = to_row_dicts(expected_file_rows(spark, folder))

    columns = ("file_id", "pattern_name", "file_bytes", "actual_rows")
    holdout_files = [
        file
        for file in get_files_with_row_counts(folder)
        if file["parent_batch_id"] >= FIRST_UNSEEN_BATCH
    ]
    assert_same_rows(
        select_columns(result, *columns), select_columns(holdout_files, *columns)
    )
    assert all(
        row["suspect"] == (row["expected_rows"] > 5 * row["actual_rows"])
        for row in result
    )
    assert all(0 <= row["expected_rows"] < float("inf") for row in result)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_row_count_forecast_is_as_accurate_as_rows_per_byte_baseline(
    spark, sample_root, scale
):
    folder = str(sample_root / scale)
    training_files = [
        file
        for file in get_files_with_row_counts(folder)
        if file["parent_batch_id"] < FIRST_UNSEEN_BATCH
    ]
    rows_per_byte = {
        pattern: sum(file["actual_rows"] for file in files)
        / sum(file["file_bytes"] for file in files)
        for (pattern,), files in (
            group_rows(training_files, "pattern_name") | {(None,): training_files}
        ).items()
    }

    result = expected_file_rows(spark, folder).collect()

    baseline_mae = fmean(
        abs(
            row.file_bytes * rows_per_byte.get(row.pattern_name, rows_per_byte[None])
            - row.actual_rows
        )
        for row in result
    )
    assert (
        fmean(abs(row.expected_rows - row.actual_rows) for row in result)
        <= 1.03 * baseline_mae
    )
