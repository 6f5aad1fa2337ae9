"""Tests for clustering error messages by cause. All messages are synthetic."""

from datetime import datetime

from lakeferry.monitoring.error_clusters import (
    summarize_failure_causes,
    cluster_error_messages,
)
from lakeferry.monitoring.queries import error_message_clusters
from lakeferry.runtime import create_local_dataframe
from lakeferry.sources.dataset import Dataset
from tests.support import frame

LOCK_ERRORS = [
    "Timed out after 30 s waiting for a lock on tgt_visits",
    "timed out after 7 s  waiting for a lock on tgt_accounts\n",
    "Gave up after 12 s waiting for a lock on tgt_visits",
]
COLUMN_ERRORS = [
    "Unknown column 'a b' in the select list",
    'Unknown column "c" in select list',
]
STACK_TRACES = [
    "Task 1 crashed\n\tat step 1\n\tat step 2",
    "Task 22 crashed\r\n\tat step 9",
]


def test_groups_messages_by_cause_and_classifies_by_retry_outcome(spark):
    def make_record(file_id: int, run_id: int, status: str, message: str) -> dict:
        load_key = {
            "source_system": "a",
            "batch_id": "1",
            "file_id": file_id,
            "conf_id": 1,
        }
        return load_key | {
            "run_id": run_id,
            "status": status,
            "message": message,
            "finished_at": datetime(2024, 3, 1),
        }

    records = [
        make_record(n, 1, "FAILED", message)
        for n, message in enumerate(
            [*LOCK_ERRORS, *COLUMN_ERRORS, *STACK_TRACES, "", " \n"]
        )
    ]
    records += [make_record(n, 2, "SUCCESS", "done") for n in range(len(LOCK_ERRORS))]
    records += [make_record(len(LOCK_ERRORS), 2, "FAILED", COLUMN_ERRORS[0])]

    causes = summarize_failure_causes(frame(spark, "load_results", records)).collect()

    assert {row.cause: (row.wordings, row.failures, row.verdict) for row in causes} == {
        "timed out after # s waiting for a lock on <name>": (2, 3, "PASSING"),
        "unknown column <value> in the select list": (2, 3, "NEEDS_FIX"),
        "task # crashed | at step #": (1, 2, "NOT_RETRIED"),
        "": (1, 2, "NOT_RETRIED"),
    }


def test_clusters_similar_messages_transitively(spark):
    chain = [
        "a b c d e",
        "b c d e f",
        "c d e f g",
        "d e f g h",
        "e f g h i",
        "f g h i j",
        "g h i j k",
        "h i j k l",
    ]
    rows = [(text, 100 - n) for n, text in enumerate([*chain, "x y z a"])]

    causes = dict(
        cluster_error_messages(
            create_local_dataframe(spark, rows, "wording string, failures bigint")
        ).collect()
    )

    assert causes == dict.fromkeys(chain, chain[0]) | {"x y z a": "x y z a"}


def test_every_failed_record_has_one_cause(spark, folder):
    causes = error_message_clusters(spark, folder).collect()

    failed_df = Dataset(spark, folder)["load_results"].filter("status = 'FAILED'")
    assert sum(row.failures for row in causes) == failed_df.count()
    assert all(row.recovered <= row.retried <= row.failures for row in causes)
