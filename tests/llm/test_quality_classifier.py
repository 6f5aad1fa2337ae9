import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from lakeferry.llm import queries
from lakeferry.llm.quality_classifier import score_quality, train_classifier
from lakeferry.runtime import create_local_dataframe
from lakeferry.sources.dataset import Dataset
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    write_documents,
)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def test_held_out_accuracy_on_sample_corpus(spark, sample_root):
    folder = str(sample_root / "sf0.1")
    held_out_df = (
        queries.quality_scores(spark, folder)
        .filter("held_out")
        .join(Dataset(spark, folder)["labels"], "doc_id")
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    accuracy_by_class = dict(
        held_out_df.groupBy("quality").agg(avg(is_correct)).collect()
    )
    assert accuracy_by_class[1] >= 0.98
    assert accuracy_by_class[0] >= 0.7


def test_learns_word_order_from_bigrams(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 6)} {'not bad but good' if n % 2 else 'not good but bad'}",
        )
        for n in range(600)
    ]
    weights = train_classifier(
        documents(spark, rows), labels(spark, [(n, n % 2) for n in range(500)])
    )
    scored = score_quality(documents(spark, rows[500:]), weights).collect()
    assert sum((row.score > 0.5) == row.doc_id % 2 for row in scored) >= 95


def test_scores_edge_case_rows_without_leaking_held_out_labels(spark, tmp_path_factory):
    # The uppercase texts are synthetic low-quality examples.
    rows = [
        (
            n,
            (
                generate_text(n, 40)
                if n % 2
                else generate_text(n, 40).upper().replace(" ", "!! ")
            ),
        )
        for n in range(100)
    ] + make_edge_case_rows()

    def compute_scores(flip_held_out: bool) -> list:
        folder = tmp_path_factory.mktemp("labelled")
        label_rows = [
            (n, n % 2 ^ (flip_held_out and zlib.crc32(str(n).encode()) % 5 == 0))
            for n in range(100)
        ]
        ids, quality = zip(
            *label_rows,
            *label_rows[:5],
            (None, 1),
            (9001, None),
            (12345, 0),
            strict=True,
        )
        pq.write_table(
            pa.table({"doc_id": ids, "quality": quality}), folder / "labels.parquet"
        )
        return (
            queries.quality_scores(spark, write_documents(folder, rows))
            .orderBy("doc_id", "score")
            .collect()
        )

    scored = compute_scores(False)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert all(
        row.predicted == row.doc_id % 2 for row in scored if row.doc_id in range(100)
    )
    assert [row.score for row in compute_scores(True)] == pytest.approx(
        [row.score for row in scored]
    )


def test_scores_default_to_half_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    assert [
        row.score
        for row in score_quality(
            docs, train_classifier(docs, labels(spark, []))
        ).collect()
    ] == [0.5, 0.5]
