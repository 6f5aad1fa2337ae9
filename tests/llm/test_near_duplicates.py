import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm import queries
from lakeferry.llm.components import connected_components
from lakeferry.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lakeferry.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from lakeferry.runtime import create_local_dataframe
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    write_documents,
)


def weights_of(text: str | None, size: int = 5) -> dict:
    words = (text or "").encode().lower().split()
    counts = Counter(
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x: dict, y: dict) -> float:
    """Compute the probability Jaccard index from its definition, grouping identical terms."""
    pair_counts = Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y)
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi) for (xj, yj), count_j in pair_counts.items()
        )
        for (xi, yi), count_i in pair_counts.items()
        if xi and yi
    )


def are_near_duplicates(x: dict, y: dict) -> bool:
    return max(similarity(x, y), len(x.keys() & y.keys()) / len(x | y)) >= 0.8 - 1e-9


def brute_force_clusters(rows) -> Counter:
    weights, labels = [weights_of(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        is_candidate = labels[i] != labels[j] and not weights[i].keys().isdisjoint(
            weights[j].keys()
        )
        if is_candidate and are_near_duplicates(weights[i], weights[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    clusters = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        ]
        for label in set(labels)
    }
    return Counter(
        (doc_id, min(set(doc_ids) - {None}, default=None), len(doc_ids))
        for doc_ids in clusters.values()
        for doc_id in doc_ids
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_docs() -> list[tuple]:
    """Generate variants above and below the similarity threshold, plus an edit chain with dissimilar endpoints."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(seed, 150), rng.randrange(1, 5), rng)
        for seed in range(3)
        for _ in range(50)
    ]
    texts.append(generate_text(5, 150))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    return list(enumerate(rng.sample(texts, len(texts))))


def test_clusters_match_brute_force(spark, tmp_path):
    words = generate_text(7, 24).split()
    boundary_rows = [
        (500, " ".join(words)),
        (501, " ".join(words[:20])),
        (502, " ".join(words[5:])),
    ]
    rows = (
        make_near_duplicate_docs()
        + boundary_rows
        + make_edge_case_rows()
        + [(600 + n, generate_text(6, 30)) for n in range(100)]
    )
    result = queries.near_duplicate_groups(spark, write_documents(tmp_path, rows))
    assert collect_multiset(result.drop("keep")) == brute_force_clusters(rows)
    assert result.filter("keep").groupBy().sum("class_size").first()[0] == len(rows)


def test_tiling_candidate_groups_preserves_clusters(spark):
    result = cluster_near_duplicates(
        documents(spark, make_near_duplicate_docs()),
        SimilaritySettings(chunk_bytes=9000),
    )
    assert collect_multiset(
        result.select("doc_id", "class_id", "class_size")
    ) == brute_force_clusters(make_near_duplicate_docs())


def test_deduplicates_on_weighted_or_unweighted_jaccard(spark):
    def make_repetitive_text(seed: int, n_repeats: int, suffix: str) -> str:
        return f"{generate_text(seed, 60)} " * n_repeats + suffix

    same_shingles = make_repetitive_text(
        1, 2, generate_text(2, 90)
    ), make_repetitive_text(1, 200, generate_text(2, 90))
    same_prefix = make_repetitive_text(
        3, 200, generate_text(4, 20)
    ), make_repetitive_text(3, 200, generate_text(5, 20))
    assert (
        similarity(*map(weights_of, same_shingles))
        < 0.8
        < similarity(*map(weights_of, same_prefix))
    )
    deduplicated = drop_near_duplicates(
        documents(spark, enumerate((*same_shingles, *same_prefix)))
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2]


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    rows = [
        (None, text),
        (3, f"{text} more"),
        (2, text),
        (2, text),
        (2, "other"),
        (None, None),
        (None, None),
    ]
    assert collect_multiset(drop_near_duplicates(documents(spark, rows))) == Counter(
        [(2, text), (2, "other"), (None, None)]
    )


def test_signatures_estimate_probability_jaccard():
    texts = ["a " * 400 + "b b c d e", "a " + "b " * 90 + "c f"]
    x, y = (weights_of(text, 1) for text in texts)
    signature_x, signature_y = compute_signatures(
        weighted_shingles(pa.array(texts), 1), 8000
    )
    assert (signature_x == signature_y).mean() == pytest.approx(
        similarity(x, y), abs=0.02
    )
    common_weights = np.array(
        [(x[shingle], y[shingle]) for shingle in x.keys() & y.keys()]
    )
    assert probability_jaccard(
        *common_weights.T, sum(x.values()), sum(y.values())
    ) == pytest.approx(similarity(x, y))


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1, 3000), "", generate_text(2, 20)]
    unbatched = [
        compute_signatures(weighted_shingles(pa.array([text]), 5), 125)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(weighted_shingles(pa.array(texts), 5), 125), unbatched
    )


def test_connected_components_on_long_shuffled_path(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = create_local_dataframe(
        spark,
        [*zip(path, path[1:], strict=False), (300, 301), (400, 400)],
        "node long, root long",
    )
    assert sorted(connected_components(edges).collect()) == [
        *((node, 0) for node in range(1, 200)),
        (301, 300),
    ]
