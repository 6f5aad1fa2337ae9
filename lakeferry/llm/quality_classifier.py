"""Logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Features come from the text only: word unigrams and bigrams, word-shape unigrams and bigrams (the classes of
a word's first and last character), and three indicators: a bias, a length bucket and a lexical diversity bucket.

Rows are scored independently and without truncation, so ids may be null or duplicated. A null text is treated
as empty and still gets a score. If there are no labels, every score is 0.5.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, xxhash64

from lakeferry.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    group_indices,
    split_words,
    hash_strings,
    utf8_bytes,
)
from lakeferry.llm.columns import doc_id_as_long
from lakeferry.llm.mixing import BLOCKS_SCHEMA, as_blocks, sum_tables
from lakeferry.llm.workers import BATCH_BYTES, map_texts
from lakeferry.runtime import broadcast_if_within_limit, materialize

_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(0x80, 0x100)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 0x80),
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The model is fitted on at most `max_labels` labelled ids, sampled by hash."""

    hash_bits: int = 19
    max_labels: int = 50_000
    epochs: int = 3
    examples_per_trainer: int = 5_000
    examples_per_step: int = 8
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01


class _SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def train_classifier(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> np.ndarray:
    """Fit and return weights that predict `label` (0 or 1) from the text of each `doc_id` in `labels`.

    Null ids and labels are ignored, multiple labels for an id are averaged, and duplicate rows count
    once. Each epoch trains on every partition independently and then averages the optimizer states.
    """
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(settings.max_labels)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_within_limit(sampled_labels, settings.max_labels), "doc_id"
    )
    examples = materialize(
        labelled_docs.distinct().sortWithinPartitions(xxhash64("doc_id"))
    )
    partitioned_examples = examples.coalesce(
        max(1, math.ceil(examples.count() / settings.examples_per_trainer))
    )

    state = np.zeros((2, 1 << settings.hash_bits))
    for _ in range(settings.epochs):
        state = _average_state(
            partitioned_examples.select("text", "label"), state, settings
        )
    return _weights(state, settings).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1, for each row. Requires no shuffle."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, values = _extract_features(
                batch["text"], len(broadcast_weights.value).bit_length() - 1
            )
            scores = _logistic(
                np.bincount(rows, values * broadcast_weights.value[columns])
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return map_texts(
        docs.select(doc_id_as_long(), "text"),
        score_partition,
        "doc_id long, score double",
        BATCH_BYTES // 2,
    )


def _average_state(
    examples: DataFrame, state: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        n_examples = 0
        for batch in batches:
            _ftrl_update(
                local_state,
                _extract_features(batch["text"], settings.hash_bits),
                batch["label"].to_numpy(),
                settings,
            )
            n_examples += len(batch)
        yield as_blocks(np.append(local_state * n_examples, n_examples))

    sums = sum_tables(
        map_texts(examples, train_partition, BLOCKS_SCHEMA, BATCH_BYTES // 2),
        (state.size + 1,),
    )
    broadcast_state.unpersist()
    return sums[:-1].reshape(state.shape).astype(np.float64) / max(sums[-1], 1)


def _ftrl_update(
    state: np.ndarray,
    features: _SparseFeatures,
    labels: np.ndarray,
    settings: FtrlSettings,
) -> None:
    """Update `state` in place. It holds each feature's adjusted gradient sum (z) and squared gradient sum (n)."""
    for start in range(0, len(labels), settings.examples_per_step):
        targets = labels[start : start + settings.examples_per_step]
        entries = slice(*features.rows.searchsorted([start, start + len(targets)]))
        rows = features.rows[entries] - start
        values = features.values[entries]
        active, columns = np.unique(features.columns[entries], return_inverse=True)

        z, n = active_state = state[:, active]
        weights = _weights(active_state, settings)
        errors = _logistic(np.bincount(rows, values * weights[columns])) - targets
        gradient = np.bincount(columns, values * errors[rows])
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / settings.alpha
        state[:, active] = z + gradient - sigma * weights, n + gradient**2


def _weights(state: np.ndarray, settings: FtrlSettings) -> np.ndarray:
    z, n = state
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded_z / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _extract_features(texts: pa.Array, bits: int) -> _SparseFeatures:
    """Extract hashed features. Values are square roots of relative frequencies, so each group has unit L2 norm."""
    distinct_words, codes, n_words = split_words(texts)
    data, offsets = utf8_bytes(distinct_words)
    shapes = mix64(
        _SHAPE_OF_BYTE[data[offsets[:-1]]] << np.uint64(8)
        | _SHAPE_OF_BYTE[data[offsets[1:] - 1]]
    )
    text_ids = group_indices(n_words)
    bigram_starts = np.flatnonzero(text_ids[:-1] == text_ids[1:])

    feature_groups = []
    for hashes in (hash_strings(pc.ascii_lower(distinct_words))[codes], shapes[codes]):
        bigrams = (hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:])[bigram_starts]
        feature_groups += [
            _build_hashed_features(text_ids, hashes, bits),
            _build_hashed_features(text_ids[bigram_starts], bigrams, bits),
        ]

    length_bucket = np.floor(2 * np.log2(1 + n_words))
    diversity_bucket = np.floor(
        np.log2(
            (1 + n_words)
            / (1 + np.bincount(feature_groups[0].rows, minlength=len(texts)))
        )
    )
    for salt, bucket in enumerate(
        (np.zeros(len(texts)), length_bucket, diversity_bucket), start=1
    ):
        feature_groups.append(
            _build_hashed_features(
                np.arange(len(texts)),
                mix64(bucket.astype(np.uint64) + np.uint64(salt << 32)),
                bits,
            )
        )

    rows, columns, values = map(np.concatenate, zip(*feature_groups, strict=True))
    order = rows.argsort(kind="stable")
    return _SparseFeatures(rows[order], columns[order], values[order])


def _build_hashed_features(
    rows: np.ndarray, hashes: np.ndarray, bits: int
) -> _SparseFeatures:
    keys, counts = np.unique(
        rows << bits | (hashes >> np.uint64(64 - bits)).view(np.int64),
        return_counts=True,
    )
    return _SparseFeatures(
        keys >> bits,
        keys & ((1 << bits) - 1),
        np.sqrt(counts / np.bincount(rows)[keys >> bits]),
    )
