import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from lakeferry.equivalent_sql import load_equivalent_sql
from lakeferry.llm import queries
from lakeferry.llm.line_dedup import (
    LineDedupSettings,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    write_documents,
)


def normalize_line(line: str) -> str:
    return line.encode().strip().lower().decode()


def expected_deduplicated_lines(rows) -> list[list[str]]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)

    def should_keep(doc_id, key):
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key] - {None})
        )

    return [
        [
            line
            for line in (text or "").split("\n")
            if should_keep(doc_id, normalize_line(line))
        ]
        for doc_id, text in rows
    ]


def make_shuffled_line_docs() -> list[tuple]:
    rng = random.Random(1)
    lines = [f"Line number {n} of many lines" for n in range(80)] + [
        "",
        "😀" * 19,
        "😀" * 20,
        "É" * 20,
        "é" * 20,
    ]
    formatters = [str, str.upper, " \t{}\r".format, "{} ".format]
    weights = [200] + [1] * 79 + [5] * 5
    texts = [
        "\n".join(
            rng.choice(formatters)(line) for line in rng.choices(lines, weights, k=12)
        )
        for _ in range(90)
    ]
    return list(zip([None, None, 7, 7, *range(86)], texts, strict=True))


def test_digests_match_brute_force(spark, tmp_path):
    rows = make_shuffled_line_docs() + make_edge_case_rows()
    expected = Counter()
    for (doc_id, text), retained_lines in zip(
        rows, expected_deduplicated_lines(rows), strict=True
    ):
        n_lines = (text or "").count("\n") + 1
        expected[
            doc_id,
            n_lines,
            n_lines - len(retained_lines),
            hashlib.sha256("\n".join(retained_lines).encode()).hexdigest(),
        ] += 1
    assert (
        collect_multiset(
            queries.deduplicated_lines(spark, write_documents(tmp_path, rows))
        )
        == expected
    )


@pytest.mark.parametrize("stripes", [1, 3])
def test_output_is_independent_of_stripe_count(spark, stripes):
    rows = make_shuffled_line_docs() * 2
    expected = Counter(
        (row[0], "\n".join(lines))
        for row, lines in zip(rows, expected_deduplicated_lines(rows), strict=True)
    )
    assert (
        collect_multiset(
            drop_repeated_lines(
                documents(spark, rows), LineDedupSettings(stripes=stripes)
            )
        )
        == expected
    )


def test_bitmaps_are_run_length_encoded_and_use_range_partitioning(spark):
    shared_line = "a line that all documents hold"
    rows = [
        (1, f"{shared_line}\n{shared_line}\nx\ny\nz"),
        (2, f"x\n{shared_line}"),
        (3, shared_line),
    ]
    bitmaps = build_keep_bitmaps(documents(spark, rows))
    assert {row.row.doc_id: row.keep_runs for row in bitmaps.collect()} == {
        1: [0, 2, 3],
        2: [1, 1, 0],
    }
    plan = bitmaps._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(hash" in plan
    assert "hashpartitioning(hash" not in plan
    assert "text#" not in plan


def test_query_matches_equivalent_sql(spark, sample_root):
    folder = sample_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        expected = Counter(
            connection.sql(load_equivalent_sql("deduplicated_lines")).fetchall()
        )
    assert collect_multiset(queries.deduplicated_lines(spark, str(folder))) == expected
