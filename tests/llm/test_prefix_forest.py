import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakeferry.llm import queries
from lakeferry.llm.prefix_forest import (
    ForestSettings,
    measure_recall,
    find_nearest_neighbours,
)
from lakeferry.runtime import create_local_dataframe


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, score string, shard string"
    return create_local_dataframe(
        spark, [(*row, "extra", "extra") for row in rows], schema
    )


def compute_recall(results, matrix: np.ndarray) -> float:
    """Return recall@10, asserting that scores are exact and ranks are ordered. Vector IDs index the rows of `matrix`."""
    hits, query_ids = 0, range(0, len(matrix), 100)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(distances[row.vec_id] for row in neighbours), abs=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(distances.argsort(kind="stable")[:10])
        )
    return hits / (10 * len(query_ids))


def test_recall_on_sample_embeddings(spark, sample_root):
    folder = sample_root / "sf0.1"
    matrix = np.array(
        pq.read_table(folder / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(queries.nearest_embeddings(spark, str(folder)).collect(), matrix)
        >= 0.9
    )


def test_recall_on_unequal_variance_clusters_with_duplicates(spark):
    rng = np.random.default_rng(1)
    clusters = rng.integers(20, size=6000)
    matrix = (
        50
        + 10 * rng.normal(size=(20, 12))[clusters]
        + rng.normal(size=(6000, 12)) * (1 + clusters[:, None]) / 5
    )
    matrix[::3] = matrix[0]
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    query_vectors = vectors.filter("vec_id % 100 = 0")
    settings = ForestSettings(min_shards=2, block_queries=25)
    recall = compute_recall(
        find_nearest_neighbours(vectors, query_vectors, 10, settings).collect(), matrix
    )
    assert recall >= 0.95
    assert measure_recall(vectors, query_vectors, 10, settings) == pytest.approx(recall)


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
    ]
    vectors = embeddings(
        spark,
        [
            *rows,
            (None, [1.0, 0.0]),
            *((100 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)),
        ],
    )
    neighbours = find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
    assert sorted(neighbours.collect()) == [
        (0, 1, 4, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


def test_empty_table_has_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    assert find_nearest_neighbours(empty_df, embeddings(spark, [(0, [1.0])])).isEmpty()
    assert measure_recall(empty_df, empty_df) == 1
