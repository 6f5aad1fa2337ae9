import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakeferry.llm import queries
from lakeferry.registry import get_area_queries
from lakeferry.runtime import materialize
from lakeferry.sources.dataset import Dataset
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    COLUMNS,
    make_edge_case_rows,
    generate_text,
    write_documents,
)
from tests.llm.test_near_duplicates import apply_random_edits


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    schemas = {
        "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
        "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    }
    for name, columns in schemas.items():
        pq.write_table(pa.schema(columns).empty_table(), folder / f"{name}.parquet")
    return write_documents(folder, [])


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    shared_line = "This sentence stands in three documents."
    # The password is a dummy test value.
    rows = [
        (1, "Too short."),
        (2, f"{generate_text(2, 50)} password=hunter22"),
        (3, generate_text(3, 300)),
    ]
    rows += [
        (4, apply_random_edits(generate_text(3, 300), 2, random.Random(1))),
        *((n, f"{generate_text(n, 50)}\n{shared_line}") for n in (5, 6, 7)),
    ]
    folder = write_documents(tmp_path, rows + make_edge_case_rows())

    docs = Dataset(spark, folder)["documents"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == COLUMNS + CONFLICTING_COLUMNS
    output_rows = docs.collect()

    assert {row.doc_id: row.text for row in output_rows if row.doc_id in range(10)} == {
        2: f"{generate_text(2, 50)} password=[SECRET]",
        3: generate_text(3, 300),
        5: generate_text(5, 50),
        6: generate_text(6, 50),
        7: f"{generate_text(7, 50)}\n{shared_line}",
    }
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}
        for row in output_rows
    )
    assert (
        corpus_pipeline.pack(spark, docs, folder).filter("start = 0").count()
        == len(output_rows)
        == 11
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:-1])
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, name, stage
):
    folder = write_documents(tmp_path, make_edge_case_rows())
    n_duplicates = 5 if name == "near_dedup" else 0
    assert (
        len(stage(spark, Dataset(spark, folder)["documents"], folder).collect())
        == len(make_edge_case_rows()) - n_duplicates
    )


@pytest.mark.parametrize(
    "query", [*get_area_queries("llm").values(), corpus_pipeline.run]
)
def test_empty_tables_produce_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.language_model_scores,
        queries.quality_scores,
        queries.bpe_round_trip,
    ],
)
def test_supports_int32_doc_ids(spark, tmp_path, query):
    ids = pa.array([1, 2, 3], pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "text": [generate_text(1, 30), "", None]}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": [1, 0, 0]}), tmp_path / "labels.parquet"
    )
    assert sorted(row.doc_id for row in query(spark, str(tmp_path)).collect()) == [
        1,
        2,
        3,
    ]


def test_secret_scan_plan_has_no_python_udf_or_shuffle(spark, sample_root):
    plan = (
        queries.secret_spans(spark, str(sample_root / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
