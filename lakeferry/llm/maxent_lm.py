"""A hashed maximum-entropy language model, based on Mikolov et al. (2011).

P(word | history) is a hierarchical softmax, with one factor per class on the path to the word's leaf (see
`word_classes`). Each logit is the log of a smoothed count plus the weights of n-gram and skip-gram features,
hashed from the history words themselves and the class. With untrained weights this is the unigram model.

The head tree is evaluated in the task that reads the text. Tail tokens carry their history through the join
that looks up their leaf, so texts are not shuffled.

Each row is scored independently and without truncation, so ids may be null or duplicated; duplicate rows each
count in training. A null or empty text is a single end token. Training on no rows gives an empty vocabulary.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from lakeferry.llm.arrays import (
    GOLDEN_RATIO_64,
    as_lists,
    group_offsets,
    from_bytes,
    group_indices,
    concat_ranges,
    utf8_bytes,
)
from lakeferry.llm.columns import doc_id_as_long
from lakeferry.llm.mixing import BLOCKS_SCHEMA, as_blocks, sum_tables
from lakeferry.llm.word_classes import (
    SMOOTHING,
    WIDTH,
    ClassTree,
    Paths,
    Vocabulary,
    build_vocabulary,
    count_tokens,
    split_tokens,
)
from lakeferry.llm.workers import map_texts
from lakeferry.runtime import materialize, get_shared_folder
from lakeferry.sources.files import Folder

_STEP_TOKENS = 4096
# Mini-batches are processed in blocks of this many rows so that the working arrays stay in the CPU cache.
_BLOCK_ROWS = 1 << 14
# Keeps exp() within the float32 range.
_MAX_LOGIT = np.float32(60)
# Views a weight row as a single value so that NumPy copies it in one operation.
_ROW_DTYPE = np.dtype((np.void, WIDTH * np.float32().itemsize))
_ONES = np.ones(WIDTH, np.float32)
_ROW_STARTS = np.arange(_BLOCK_ROWS) * WIDTH
# Each trainer output row is either a block of weight updates or a tail token.
_TRAINER_OUTPUT_SCHEMA = f"{BLOCKS_SCHEMA}, word string, history binary"
_TRAINER_OUTPUT_ARROW_SCHEMA = pa.schema(
    {
        "first": pa.int64(),
        "cells": pa.binary(),
        "word": pa.string(),
        "history": pa.binary(),
    }
)


@dataclass(frozen=True)
class MaxEntSettings:
    """Model and training hyperparameters."""

    # Each feature lists the lags of its context words. The defaults are a bigram, a trigram and a skip bigram.
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    # Each feature has 2 ** hash_bits weight rows per tree.
    hash_bits: int = 16
    # Number of words broadcast with their counts. Counts and leaves of the remaining words come from a join.
    head_words: int = 250_000
    epochs: int = 1
    # A row's step size is learning_rate / (prior_tokens + its usage count). Updates are capped at max_move per batch.
    learning_rate: float = 24.0
    prior_tokens: float = 400.0
    max_move: float = 1.0
    tokens_per_trainer: int = 8_000_000
    max_trainers: int = 8192


@dataclass(frozen=True)
class MaxEntModel:
    """A trained model: the vocabulary, the tail word table, and the feature weights of the head and tail trees."""

    settings: MaxEntSettings
    vocabulary: Vocabulary
    tail: DataFrame
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, settings: MaxEntSettings = MaxEntSettings()
) -> MaxEntModel:
    """Build the vocabulary and train the model on every token in `docs`.

    In each epoch, every trainer runs mini-batch gradient descent over its partition of the corpus. The
    updates to each weight row are then averaged, weighted by how often each trainer used that row.
    Head trainers also emit the tail tokens, so each epoch scans the texts only once.
    """
    spark = docs.sparkSession
    context = docs.sparkSession.sparkContext
    vocabulary, tail = build_vocabulary(count_tokens(docs), settings.head_words)
    encoder = context.broadcast(_TokenEncoder(settings, vocabulary))

    def get_trainer_count(n_tokens: int) -> int:
        desired = max(
            context.defaultParallelism,
            math.ceil(n_tokens / settings.tokens_per_trainer),
        )
        return min(desired, settings.max_trainers)

    def prepare_head_batch(batch: pa.RecordBatch) -> _TrainingBatch:
        tokens = encoder.value.read(batch["text"])
        return tokens.examples, [tokens.tail]

    def prepare_tail_batch(batch: pa.RecordBatch) -> _TrainingBatch:
        return _decode_tail_examples(batch), []

    head_input = docs.select("text").coalesce(get_trainer_count(vocabulary.n_tokens))
    weights = np.zeros(
        (2, len(settings.features) << settings.hash_bits, WIDTH), np.float32
    )
    head_network = _Network(settings, vocabulary.head_tree, weights[0])
    tail_network = _Network(settings, vocabulary.tail_tree, weights[1])
    n_tail_tokens = vocabulary.n_tokens - int(vocabulary.counts.sum())
    for _ in range(settings.epochs):
        with Folder(spark, get_shared_folder(spark)).temporary("epoch") as temp_dir:
            with _training_task(context, head_network, prepare_head_batch) as task:
                writer = map_texts(head_input, task, _TRAINER_OUTPUT_SCHEMA).write
                writer.option("parquet.enable.dictionary", False).parquet(temp_dir.path)
            trainer_output = spark.read.schema(_TRAINER_OUTPUT_SCHEMA).parquet(
                temp_dir.path
            )
            _apply_mean_updates(head_network, trainer_output)
            if n_tail_tokens:
                # The join partitions tokens by word, so repartition to give each trainer a representative mix.
                tail_input = (
                    trainer_output.join(tail.hint("shuffle_hash"), "word")
                    .select("leaf", "history")
                    .repartition(get_trainer_count(n_tail_tokens))
                )
                with _training_task(context, tail_network, prepare_tail_batch) as task:
                    _apply_mean_updates(
                        tail_network,
                        tail_input.mapInArrow(task, _TRAINER_OUTPUT_SCHEMA),
                    )
    encoder.unpersist()
    return MaxEntModel(settings, vocabulary, tail, weights)


def score_documents(docs: DataFrame, model: MaxEntModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and the log10 probabilities `unigram_score` and `score` for each row.

    The unigram model uses the same smoothed counts and a single unknown-word token.
    """
    settings = model.settings
    vocabulary = model.vocabulary
    context = docs.sparkSession.sparkContext
    encoder = context.broadcast(_TokenEncoder(settings, vocabulary))
    head_network = context.broadcast(
        _Network(settings, vocabulary.head_tree, model.weights[0])
    )
    tail_network = context.broadcast(
        _Network(settings, vocabulary.tail_tree, model.weights[1])
    )

    def score_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = head_network.value.aligned_copy()
        log_counts = np.append(
            0.0, np.log10(encoder.value.vocabulary.counts + SMOOTHING)
        )
        for batch in batches:
            examples, tail, n_tokens = encoder.value.read(batch["text"])
            # Every text has at least its end token, so no range is empty.
            sum_per_text = partial(
                np.add.reduceat, indices=group_offsets(n_tokens)[:-1]
            )
            n_tail = sum_per_text(examples.leaves == 0, dtype=np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "head_score": sum_per_text(network.log_chances(examples)),
                    "head_counts": sum_per_text(log_counts[examples.leaves]),
                    "tail": as_lists(tail.to_struct_array(), n_tail),
                }
            )

    def score_tail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = tail_network.value.aligned_copy()
        for batch in batches:
            scores = network.log_chances(_decode_tail_examples(batch))
            yield pa.record_batch(
                {"row": batch["row"], "count": batch["count"], "score": scores}
            )

    schema = (
        "doc_id long, n_tokens long, head_score double, head_counts double, "
        "tail array<struct<word: string, history: binary>>"
    )
    head_scores = map_texts(docs.select(doc_id_as_long(), "text"), score_head, schema)
    head_scores = materialize(
        head_scores.withColumn("row", monotonically_increasing_id())
    )
    leaf = coalesce("leaf", lit(vocabulary.tail_tree.n_leaves - 1))
    tail_scores = (
        head_scores.select("row", inline("tail"))
        .join(model.tail.hint("shuffle_hash"), "word", "left")
        .select("row", "count", leaf.alias("leaf"), "history")
        .mapInArrow(score_tail, "row long, count long, score double")
        .groupBy("row")
        .agg(
            count_if(isnull("count")).alias("n_unknown"),
            F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("tail_counts"),
            F.sum("score").alias("tail_score"),
        )
    )

    log_counts = col("head_counts") + zeroifnull("tail_counts")
    unigram_mass = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
    return head_scores.join(tail_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - zeroifnull("n_unknown")).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(unigram_mass)).alias(
            "unigram_score"
        ),
        (col("head_score") + zeroifnull("tail_score")).alias("score"),
    )


class _Examples(NamedTuple):
    """Each token's leaf and the hashes of its preceding words, most recent first, zero-padded at the text start."""

    leaves: np.ndarray
    histories: np.ndarray


class _TokenBatch(NamedTuple):
    """Encoded texts: head-tree examples for all tokens, `word` and `history` of tail tokens, and tokens per text."""

    examples: _Examples
    tail: pa.RecordBatch
    n_tokens: np.ndarray


@dataclass(frozen=True)
class _TokenEncoder:
    """Encodes texts as tokens with their histories."""

    settings: MaxEntSettings
    vocabulary: Vocabulary

    def read(self, texts: pa.Array) -> _TokenBatch:
        words, codes, n_tokens = split_tokens(texts)
        ranks, hashes = self.vocabulary.look_up(words)
        leaves = _at(1 + ranks, codes)
        token_hashes = _at(hashes.astype(np.uint32), codes)
        max_lag = max(set().union(*self.settings.features), default=1)
        starts = group_offsets(n_tokens)[:-1]
        histories = np.empty((len(codes), max_lag), np.uint32, order="F")
        for lagged_hashes in histories.T:
            lagged_hashes[1:] = token_hashes[:-1]
            lagged_hashes[starts] = 0
            token_hashes = lagged_hashes

        tail_idx = np.flatnonzero(leaves == 0)
        packed = from_bytes(
            pa.binary(),
            histories[tail_idx].ravel(),
            np.arange(len(tail_idx) + 1) * histories[0].nbytes,
        )
        tail = pa.record_batch({"word": words.take(codes[tail_idx]), "history": packed})
        return _TokenBatch(_Examples(leaves, histories), tail, n_tokens)


def _decode_tail_examples(batch: pa.RecordBatch) -> _Examples:
    packed, _ = utf8_bytes(batch["history"].cast(pa.binary()).view(pa.string()))
    return _Examples(
        batch["leaf"].to_numpy(), packed.view(np.uint32).reshape(len(batch), -1)
    )


# A prepared batch: examples for the tree being trained, and tokens to forward to the tail trainers.
_TrainingBatch = tuple[_Examples, list[pa.RecordBatch]]


@contextmanager
def _training_task(
    context: SparkContext,
    network: "_Network",
    lesson_of: Callable[[pa.RecordBatch], _TrainingBatch],
) -> Iterator[Callable]:
    """Broadcast `network` and yield a function that trains a copy of it on one partition."""
    shared = context.broadcast(network)
    try:
        yield partial(_compute_weight_updates, shared, lesson_of)
    finally:
        shared.unpersist()


def _compute_weight_updates(
    shared: Broadcast,
    lesson_of: Callable[[pa.RecordBatch], _TrainingBatch],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition. Yield its tail tokens, then each weight row's usage-weighted delta and usage count."""
    initial_network = shared.value
    local_network = initial_network.aligned_copy()
    usage_counts = np.zeros(len(local_network.weights), np.float32)
    for batch in batches:
        examples, tail_batches = lesson_of(batch)
        local_network.learn(examples, usage_counts)
        yield from map(_to_trainer_output, tail_batches)
    usage_column = usage_counts[:, None]
    local_network.weights -= initial_network.weights
    local_network.weights *= usage_column
    yield _to_trainer_output(
        as_blocks(np.hstack([local_network.weights, usage_column]))
    )


def _to_trainer_output(batch: pa.RecordBatch) -> pa.RecordBatch:
    names = batch.schema.names
    columns = [
        batch[field.name] if field.name in names else pa.nulls(len(batch), field.type)
        for field in _TRAINER_OUTPUT_ARROW_SCHEMA
    ]
    return pa.record_batch(columns, schema=_TRAINER_OUTPUT_ARROW_SCHEMA)


def _apply_mean_updates(network: "_Network", trainer_output: DataFrame) -> None:
    """Update `network` in place with the usage-weighted mean of the trainers' deltas."""
    sums = sum_tables(
        trainer_output.select("first", "cells").dropna(),
        (len(network.weights), WIDTH + 1),
    )
    network.weights += sums[:, :WIDTH] / np.maximum(sums[:, WIDTH:], 1)


class _MiniBatch(NamedTuple):
    """A mini-batch of softmax decisions, one per class on each token's path.

    `rows` indexes the active weight rows by feature and decision, `bias_rows` indexes the tree's biases, and
    `outcomes` holds each decision's target label among its `WIDTH` outputs.
    """

    rows: np.ndarray
    bias_rows: np.ndarray
    outcomes: np.ndarray


class _Network:
    """Evaluates and updates the weights of one tree for one batch of tokens at a time."""

    def __init__(self, settings: MaxEntSettings, tree: ClassTree, weights: np.ndarray):
        self.settings = settings
        self.tree = tree
        self.weights = weights

    @property
    def _tables(self) -> np.ndarray:
        return self.weights.reshape(len(self.settings.features), -1, WIDTH)

    def aligned_copy(self) -> "_Network":
        """Return a network with its own copy of the weights, cache-line aligned for fast access."""
        weights = _allocate_aligned_rows(len(self.weights))
        weights[:] = self.weights
        return _Network(self.settings, self.tree, weights)

    def log_chances(self, examples: _Examples) -> np.ndarray:
        """Return log10 P(leaf | history) for each token."""
        paths, starts, codes = self.tree.shared_paths(examples.leaves)
        offsets = _at(starts, codes)
        depths = _at(paths.depths, codes).astype(np.int8)
        scores = np.empty(len(codes))
        for block in _blocks(len(codes)):
            # Sort by descending path depth so that the tokens active at each level form a contiguous slice.
            order = np.argsort(-depths[block], kind="stable")
            contexts = self._contexts(examples.histories[block]).take(
                order, 1, mode="clip"
            )
            roots = _at(offsets[block], order)
            log_probs = np.zeros(len(order))
            for level in range(depths[block].max()):
                active = slice(np.count_nonzero(depths[block] > level))
                rows, bias_rows, labels = self._step(
                    contexts[:, active], paths, roots[active] + level
                )
                exp_logits = self._odds(rows, bias_rows, self._workspace[1, active])
                log_probs[active] += np.log(
                    np.divide(
                        _at(exp_logits.ravel(), _flat_indices(labels)),
                        exp_logits @ _ONES,
                        dtype=np.float64,
                    )
                )
            scores[block][order] = log_probs / math.log(10)
        return scores

    def learn(self, examples: _Examples, usage_counts: np.ndarray) -> None:
        """Run mini-batch gradient descent on `examples`, updating the per-row `usage_counts` in place."""
        settings = self.settings
        usage_by_feature = usage_counts.reshape(len(self._tables), -1)
        for rows, bias_rows, labels in self._steps(examples):
            gradient = _allocate_aligned_rows(len(labels))
            for block in _blocks(len(labels)):
                probs = self._odds(rows[:, block], bias_rows[block], gradient[block])
                probs *= _repeat_per_cell(1 / (probs @ _ONES))
                np.subtract.at(
                    probs.ravel(), _flat_indices(labels[block]), np.float32(1)
                )
            for table, table_usage, table_rows in zip(
                self._tables, usage_by_feature, rows, strict=True
            ):
                active_rows, counts, sums = _sum_gradients_by_row(table_rows, gradient)
                table_usage[active_rows] = total_usage = (
                    _at(table_usage, active_rows) + counts
                )
                decayed_rates = settings.learning_rate / (
                    settings.prior_tokens + total_usage
                )
                self._descend(
                    table,
                    active_rows,
                    sums,
                    np.minimum(decayed_rates, settings.max_move / counts),
                )

    def _contexts(self, histories: np.ndarray) -> np.ndarray:
        """Return the hashes of the context words, indexed by feature and token."""
        contexts = np.zeros((len(self.settings.features), len(histories)), np.uint64)
        for hashes, lags in zip(contexts, self.settings.features, strict=True):
            for lag in lags:
                hashes += histories[:, lag - 1]
                hashes *= GOLDEN_RATIO_64
        contexts *= GOLDEN_RATIO_64
        return contexts

    def _step(
        self, contexts: np.ndarray, paths: Paths, decision_idx: np.ndarray
    ) -> _MiniBatch:
        """Build a mini-batch from the entries of `paths` at `decision_idx` and their context hashes."""
        cells = _at(paths.cells, decision_idx)
        classes = cells // WIDTH
        rows = contexts + classes.astype(np.uint64) * GOLDEN_RATIO_64
        rows >>= np.uint64(64 - self.settings.hash_bits)
        return _MiniBatch(
            rows.view(np.int64),
            _at(paths.bias_rows, decision_idx),
            cells - classes * WIDTH,
        )

    def _odds(
        self, rows: np.ndarray, bias_rows: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Compute the `WIDTH` exponentiated logits for each decision in a block, writing them to `out`."""
        logits = _at(self.tree.biases, bias_rows, out)
        for table, table_rows in zip(self._tables, rows, strict=True):
            logits += _at(table, table_rows, self._workspace[0, : len(out)])
        if logits.max() > _MAX_LOGIT or logits.min() < -_MAX_LOGIT:
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
        return np.exp(logits, out=logits)

    def _steps(self, examples: _Examples) -> Iterator[_MiniBatch]:
        paths, starts, codes = self.tree.shared_paths(examples.leaves)
        offsets = _at(starts, codes)
        depths = _at(paths.depths, codes)
        for block in _blocks(len(codes), _STEP_TOKENS):
            token_idx = group_indices(depths[block])
            decision_idx = _at(
                offsets[block] - group_offsets(depths[block])[:-1], token_idx
            )
            decision_idx += np.arange(len(token_idx))
            contexts = self._contexts(examples.histories[block]).take(
                token_idx, 1, mode="clip"
            )
            yield self._step(contexts, paths, decision_idx)

    def _descend(
        self,
        table: np.ndarray,
        rows: np.ndarray,
        gradient: np.ndarray,
        rates: np.ndarray,
    ) -> None:
        """Apply a gradient step to the distinct `rows` of `table` with per-row rates. Overwrites `gradient`."""
        for block in _blocks(len(rows)):
            updates = gradient[block]
            updates *= _repeat_per_cell(rates[block])
            new_weights = _at(table, rows[block], self._workspace[0, : len(updates)])
            new_weights -= updates
            _store(table, rows[block], new_weights)

    @cached_property
    def _workspace(self) -> np.ndarray:
        return _allocate_aligned_rows(2 * _BLOCK_ROWS).reshape(2, _BLOCK_ROWS, WIDTH)


def _blocks(n_rows: int, size: int = _BLOCK_ROWS) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_rows, size))


def _flat_indices(labels: np.ndarray) -> np.ndarray:
    """Return the index of each decision's target label in the flattened block."""
    return _ROW_STARTS[: len(labels)] + labels


def _allocate_aligned_rows(n_rows: int) -> np.ndarray:
    """Allocate an uninitialised table, aligned so that no row crosses a cache-line boundary."""
    buffer = np.empty((n_rows + 1) * _ROW_DTYPE.itemsize, np.uint8)
    return np.ndarray(
        (n_rows, WIDTH), np.float32, buffer, -buffer.ctypes.data % _ROW_DTYPE.itemsize
    )


def _at(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return `values[indices]` for in-bounds indices. Skips NumPy's bounds check, which would double the time."""
    return values.take(indices, 0, out, "clip")


def _store(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    table.view(_ROW_DTYPE).put(rows, values.view(_ROW_DTYPE), "clip")


def _repeat_per_cell(factors: np.ndarray) -> np.ndarray:
    """Repeat each row's factor across `WIDTH` columns. NumPy broadcasting is slow for rows this short."""
    return factors.repeat(WIDTH).reshape(-1, WIDTH)


def _sum_gradients_by_row(
    rows: np.ndarray, gradient: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct `rows` with their occurrence counts and summed gradients.

    Most rows occur once or twice. Only later occurrences use a cumulative sum, which is slow and less precise.
    Rows occurring three or more times come first and singletons last, so every addition targets a contiguous slice.
    """
    sorted_rows, order = _sort_with_indices(rows)
    is_duplicate = np.zeros(len(rows) + 2, bool)
    np.equal(sorted_rows[1:], sorted_rows[:-1], out=is_duplicate[1:-2])
    is_first = ~is_duplicate[:-2]
    has_next = is_duplicate[1:-1]
    next_has_next = is_duplicate[2:]
    masks = (has_next & next_has_next, has_next & ~next_has_next, ~has_next)
    multi_starts, pair_starts, single_starts = (
        np.flatnonzero(is_first & mask) for mask in masks
    )
    starts = np.concatenate([multi_starts, pair_starts, single_starts])
    repeated = slice(len(multi_starts) + len(pair_starts))

    sums = _at(gradient, _at(order, starts), _allocate_aligned_rows(len(starts)))
    counts = np.ones(len(starts), np.float32)
    sums[repeated] += _at(gradient, _at(order, starts[repeated] + 1))
    counts[repeated] = 2

    is_inner = has_next & ~is_first
    n_extra = np.flatnonzero(is_inner & ~next_has_next) - multi_starts
    # Viewing as complex64 lets cumsum add two float32 values at a time.
    extra = _at(gradient, _at(order, np.flatnonzero(is_inner) + 1)).view(np.complex64)
    extra_sums = _at(
        extra.cumsum(axis=0, out=extra).view(np.float32), n_extra.cumsum() - 1
    )
    extra_sums[1:] -= extra_sums[:-1].copy()
    sums[: len(multi_starts)] += extra_sums
    counts[: len(multi_starts)] = n_extra + 2
    return _at(sorted_rows, starts).astype(np.intp), counts, sums


def _sort_with_indices(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted `rows` and their original indices. Packing both into one sort key is faster than `argsort`."""
    index_bits = len(rows).bit_length()
    key_type = np.int32 if int(rows.max()).bit_length() + index_bits < 32 else np.int64
    keys = rows.astype(key_type) << index_bits | np.arange(len(rows), dtype=key_type)
    keys.sort()
    return keys >> index_bits, keys & ((1 << index_bits) - 1)
