import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm import maxent_lm, queries, word_classes
from lakeferry.llm.arrays import group_sums
from lakeferry.llm.maxent_lm import (
    MaxEntSettings,
    _sum_gradients_by_row,
    score_documents,
    train_language_model,
)
from lakeferry.llm.word_classes import WIDTH, Vocabulary
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support import configured


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def expected_unigram_scores(train_rows, rows) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return sorted(
        (
            len(reference_tokenize(text)),
            sum(token in counts for token in reference_tokenize(text)),
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in reference_tokenize(text)
            ),
        )
        for _, text in rows
    )


def assert_close(actual, expected):
    for actual_row, expected_row in zip(
        sorted(map(tuple, actual)), expected, strict=True
    ):
        assert actual_row == pytest.approx(expected_row, rel=1e-9)


def test_base_scores_match_brute_force_unigram_model(spark, tmp_path):
    rows = [(n, generate_text(n, 60)) for n in range(60)] + make_edge_case_rows()
    train_rows = [
        row
        for row in rows
        if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 10
    ]
    scored = queries.language_model_scores(
        spark, write_documents(tmp_path, rows)
    ).collect()
    assert_close(
        [(row.n_tokens, row.n_known, row.base_score) for row in scored],
        expected_unigram_scores(train_rows, rows),
    )
    assert {row.train_tokens for row in scored} == {
        sum(len(reference_tokenize(text)) for _, text in train_rows)
    }
    assert Counter(row.doc_id for row in scored if not row.held_out) == Counter(
        doc_id for doc_id, _ in train_rows
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_tail_word_counts_are_exact(spark):
    rows = [(n, generate_text(n, 200)) for n in range(30)]
    model = train_language_model(
        documents(spark, rows[:20]), MaxEntSettings(head_words=30)
    )
    scored = score_documents(documents(spark, rows), model).select(
        "n_tokens", "n_known", "unigram_score"
    )
    assert len(model.vocabulary.words) <= 30
    assert_close(scored.collect(), expected_unigram_scores(rows[:20], rows))


def test_held_out_text_scores_above_shuffled_text_and_unigram_baseline(spark):
    rng = random.Random(1)

    def sample_markov_chain() -> list[str]:
        state = rng.randrange(50)
        return [
            f"w{(state := (7 * state + rng.randrange(2)) % 50)}" for _ in range(300)
        ]

    train_docs = documents(
        spark, [(n, " ".join(sample_markov_chain())) for n in range(400)]
    )
    model = train_language_model(train_docs, MaxEntSettings(epochs=2))
    words = sample_markov_chain()
    held_out = documents(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    )
    ordered, shuffled = score_documents(held_out, model).orderBy("doc_id").collect()
    assert ordered.score > 0.5 * ordered.unigram_score
    assert shuffled.score < shuffled.unigram_score


@pytest.mark.parametrize("head_words", [250_000, 100])
def test_learns_word_order_for_head_and_tail_of_large_vocabulary(spark, head_words):
    rng = random.Random(1)
    successors = rng.sample(range(4000), 4000)

    def sample_markov_chain() -> list[str]:
        state = rng.randrange(4000)
        return [
            f"w{(state := successors[state - rng.randrange(2)])}" for _ in range(500)
        ]

    train_docs = documents(
        spark, [(n, " ".join(sample_markov_chain())) for n in range(2000)]
    )
    model = train_language_model(
        train_docs, MaxEntSettings(epochs=2, head_words=head_words)
    )
    words = sample_markov_chain()
    held_out = documents(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    )
    ordered, shuffled = score_documents(held_out, model).orderBy("doc_id").collect()
    assert model.vocabulary.n_distinct == 4001
    assert ordered.score > 0.5 * ordered.unigram_score
    assert shuffled.score < shuffled.unigram_score


@pytest.mark.parametrize("sizes", [[1], [16], [17], [1, 3, 40, 700, 9000, 70_000]])
def test_leaf_paths_are_unique_with_probability_proportional_to_mass(sizes):
    masses = 7.0 ** -np.arange(len(sizes))
    tree = word_classes.ClassTree(masses, np.array(sizes))

    cells, bias_rows, depths = tree.paths(np.arange(sum(sizes)))

    assert len(set(cells[np.cumsum(depths) - 1])) == sum(sizes)
    probabilities = np.exp(group_sums(tree.biases[bias_rows, cells % WIDTH], depths))
    np.testing.assert_allclose(
        probabilities, np.repeat(masses, sizes) / (masses @ sizes), rtol=1e-5
    )


def test_zero_weights_match_unigram_model_for_rare_long_and_unknown_words(spark):
    rows = [(n, f"{generate_text(n, 200)} {'x' * 70}") for n in range(30)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        model = train_language_model(
            documents(spark, rows[:20]), MaxEntSettings(head_words=30)
        )
    scored = score_documents(
        documents(spark, rows), replace(model, weights=0 * model.weights)
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [row.unigram_score for row in scored], rel=1e-6
    )


@pytest.mark.parametrize("head_words", [250_000, 1])
def test_text_probabilities_sum_to_one(spark, head_words):
    train_docs = documents(
        spark, enumerate(["", "", "", "", "", "a", "b", "a b"] * 2000)
    )
    model = train_language_model(train_docs, MaxEntSettings(head_words=head_words))
    texts, longest_texts = [""], [""]
    for _ in range(8):
        longest_texts = [f"{text} {word}" for text in longest_texts for word in "ab"]
        texts += longest_texts
    for weights in (model.weights, 0 * model.weights):
        scored = score_documents(
            documents(spark, enumerate(texts)), replace(model, weights=weights)
        )
        assert 0.999 < sum(10**row.score for row in scored.collect()) <= 1.00001


def test_sums_gradients_for_duplicate_rows():
    rng = np.random.default_rng(1)
    rows = rng.zipf(1.5, 2000).clip(max=65_535).astype(np.uint16)
    gradient = rng.uniform(-1, 1, (2000, WIDTH)).astype(np.float32)

    active_rows, counts, sums = _sum_gradients_by_row(rows, gradient)

    assert dict(zip(active_rows, counts, strict=True)) == Counter(rows)
    assert sums == pytest.approx(
        np.stack([gradient[rows == row].sum(axis=0) for row in active_rows]), abs=1e-3
    )


def test_rare_row_gradients_avoid_cumulative_sum_precision_loss():
    rows = np.array([0] * 1000 + [1, 2, 2], np.uint16)
    gradient = np.outer(np.where(rows == 0, 1, 2.0**-20), np.ones(WIDTH)).astype(
        np.float32
    )

    active_rows, _, sums = _sum_gradients_by_row(rows, gradient)

    assert dict(zip(active_rows, sums[:, 0], strict=True)) == {
        0: 1000,
        1: 2.0**-20,
        2: 2.0**-19,
    }


def test_epoch_trains_both_trees_in_a_single_pass(spark, monkeypatch):
    calls, map_texts = [], maxent_lm.map_texts
    monkeypatch.setattr(
        maxent_lm, "map_texts", lambda *args: calls.append(args) or map_texts(*args)
    )

    model = train_language_model(
        documents(spark, [(1, generate_text(1, 200))]), MaxEntSettings(head_words=5)
    )

    assert len(calls) == 1
    assert model.weights[0].any() and model.weights[1].any()


@pytest.mark.parametrize("n_leaves", [1000, 1_000_000])
def test_shared_paths_match_per_leaf_paths(n_leaves):
    tree = word_classes.ClassTree(np.ones(1), np.array([n_leaves]))
    leaves = np.array([7, n_leaves - 1, 0, 7])

    paths, starts, codes = tree.shared_paths(leaves)

    cells = np.concatenate(
        [paths.cells[starts[code] : starts[code + 1]] for code in codes]
    )
    assert cells.tolist() == tree.paths(leaves).cells.tolist()


def test_lookup_ranks_only_exact_head_word_matches():
    head_words = ["the", "", "é", "ab", "ba"]
    trees = (
        word_classes.ClassTree(np.ones(1), np.array([n_leaves])) for n_leaves in (6, 1)
    )
    vocabulary = Vocabulary(pa.array(head_words), np.ones(5), *trees, 5, 5)
    unknown_words = ["th", "the\0", *generate_text(1, 200).upper().split()]

    ranks, _ = vocabulary.look_up(pa.array(head_words[::-1] + unknown_words))

    assert ranks.tolist() == [4, 3, 2, 1, 0] + [-1] * len(unknown_words)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), train_language_model(documents(spark, []))
    ).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, pytest.approx(0))
    assert -math.inf < row.score < 0


def test_count_tokens_is_exact_and_shuffles_far_fewer_rows_than_words(
    spark, monkeypatch
):
    map_outputs = []
    map_texts = word_classes.map_texts
    monkeypatch.setattr(
        word_classes,
        "map_texts",
        lambda *args: map_outputs.append(map_texts(*args)) or map_outputs[-1],
    )
    rows = [
        (n, " ".join(f"w{word}" for word in range(n * 20_000, 100_000)))
        for n in range(3)
    ] + make_edge_case_rows()

    # Use Arrow batches small enough that batch boundaries fall inside buckets.
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        token_counts = word_classes.count_tokens(
            documents(spark, rows).repartition(3, "doc_id")
        ).collect()

    expected = Counter(
        token or b"" for _, text in rows for token in reference_tokenize(text)
    )
    assert sorted((word.encode(), count) for word, count in token_counts) == sorted(
        expected.items()
    )
    assert map_outputs[0].count() < len(expected) / 4


@pytest.mark.parametrize("largest_weight", [3, 50])
def test_level_by_level_scoring_matches_hierarchical_softmax(largest_weight):
    rng = np.random.default_rng(1)
    tree = word_classes.ClassTree(np.array([500.0, 1.0]), np.array([5, 3000]))
    weights = rng.uniform(-largest_weight, largest_weight, (3 << 8, WIDTH)).astype(
        np.float32
    )
    network = maxent_lm._Network(MaxEntSettings(hash_bits=8), tree, weights)
    leaves = rng.zipf(1.2, 20_000) % 3005
    histories = rng.integers(0, 99, (20_000, 2), np.uint32)
    paths = tree.paths(leaves)
    step = network._step(
        network._contexts(histories.repeat(paths.depths, 0)),
        paths,
        np.arange(len(paths.cells)),
    )
    logit_terms = [
        table[rows].astype(float)
        for table, rows in zip(network._tables, step.rows, strict=True)
    ]
    exp_logits = np.exp(sum(logit_terms, tree.biases[paths.bias_rows]).clip(-60, 60))
    probabilities = exp_logits[
        np.arange(len(exp_logits)), paths.cells % WIDTH
    ] / exp_logits.sum(axis=1)

    scores = network.log_chances(maxent_lm._Examples(leaves, histories))

    np.testing.assert_allclose(
        scores, group_sums(np.log10(probabilities), paths.depths), rtol=1e-6, atol=1e-5
    )
