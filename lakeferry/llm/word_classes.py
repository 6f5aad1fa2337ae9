"""Language model vocabulary: exact token counts and the word classes for a hierarchical softmax.

Text is tokenized into ASCII-lowercased words followed by an end token, represented by the empty string.
Frequent words (the *head*) are broadcast, while the rest (the *tail*) are looked up with a join. Each part has
a class tree that scales with its size, and every word maps to a unique leaf in one of the two trees.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)

from lakeferry.llm.arrays import (
    Words,
    as_lists,
    group_offsets,
    split_words,
    hash_strings,
)
from lakeferry.llm.workers import BATCH_BYTES, map_texts
from lakeferry.runtime import materialize

WIDTH = 16
# Additive smoothing applied to every token count, including unknown tokens.
SMOOTHING = 0.1

_MAX_HEAD_WORD_BYTES = 64
# Workers cache all paths for trees with up to this many leaves (about 13 MB). Larger trees compute paths per batch.
_MAX_CACHED_PATHS = 1 << 18
# Number of hash buckets used to shuffle word counts. Each task aggregates its buckets sequentially.
_COUNT_BUCKETS = 1 << 12
# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


class Paths(NamedTuple):
    """Flattened root-to-leaf paths: the cell and bias row for each step, and the depth of each leaf."""

    cells: np.ndarray
    bias_rows: np.ndarray
    depths: np.ndarray


class ClassTree:
    """A tree with `WIDTH` cells per class over run-length encoded leaves: `sizes[i]` leaves of mass `masses[i]`.

    Classes are numbered in level order, and the cells of class c start at c * WIDTH. On each level, the first
    cells hold leaves and the rest point to classes on the next level, so paths can be computed instead of stored.
    Only classes that span a run or level boundary need their own biases, which keeps the tree compact even for
    a very large vocabulary.
    """

    def __init__(self, masses: np.ndarray, sizes: np.ndarray):
        self._run_edges = group_offsets(sizes)
        self._mass_edges = np.append(0.0, np.cumsum(masses * sizes))
        self.n_leaves, self.mass = int(self._run_edges[-1]), float(self._mass_edges[-1])

        leaf_counts, class_counts = [], [1]
        while sum(leaf_counts) < self.n_leaves:
            leaf_counts.append(
                self._leaves_of_level(sum(leaf_counts), WIDTH * class_counts[-1])
            )
            class_counts.append(WIDTH * class_counts[-1] - leaf_counts[-1])
        self._first_leaf = group_offsets(leaf_counts)
        self._first_class = group_offsets(class_counts)

        cells, _ = self._cells(
            np.append(self._run_edges, self._first_leaf).clip(max=self.n_leaves - 1)
        )
        self._uneven = np.unique(cells // WIDTH)
        mass = np.vstack(
            [
                np.diff(self._mass_before(self._leaf_edges(self._uneven))) + 1e-30,
                np.ones(WIDTH),
            ]
        )
        # Log probability of each cell within its class. All uniform classes share the last row.
        self.biases = np.log(mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)

    def paths(self, leaves: np.ndarray) -> Paths:
        cells, depths = self._cells(leaves)
        classes = cells // WIDTH
        rows = self._uneven.searchsorted(classes)
        return Paths(
            cells,
            np.where(
                self._uneven.take(rows, mode="clip") == classes, rows, len(self._uneven)
            ),
            depths,
        )

    def shared_paths(self, leaves: np.ndarray) -> tuple[Paths, np.ndarray, np.ndarray]:
        """Return deduplicated paths, their start offsets, and the path index for each input leaf."""
        if self.n_leaves <= _MAX_CACHED_PATHS:
            return *self._all_paths, leaves
        encoded = pa.array(leaves).dictionary_encode()
        paths = self.paths(encoded.dictionary.to_numpy())
        return paths, group_offsets(paths.depths), encoded.indices.to_numpy()

    @cached_property
    def _all_paths(self) -> tuple[Paths, np.ndarray]:
        paths = Paths(
            *(
                values.astype(np.int32)
                for values in self.paths(np.arange(self.n_leaves))
            )
        )
        return paths, group_offsets(paths.depths)

    def _mass_before(self, leaves: np.ndarray | list[int]) -> np.ndarray:
        return np.interp(leaves, self._run_edges, self._mass_edges)

    def _leaves_of_level(self, first: int, n_cells: int) -> int:
        """Return the number of leaves to place on a level.

        To minimize average path length, leaves with less than a third of the mean mass per free cell move deeper.
        """
        n_remaining = self.n_leaves - first
        if n_remaining <= n_cells:
            return n_remaining

        def is_below_mass_threshold(n_placed: int) -> bool:
            mass_before, mass_after = self._mass_before(
                [first + n_placed, first + n_placed + 1]
            )
            return (
                3 * (mass_after - mass_before) * (n_cells - n_placed)
                < self.mass - mass_before
            )

        spare_cells = (WIDTH * n_cells - n_remaining) // (WIDTH - 1)
        return max(
            bisect_left(range(n_cells - 1), True, key=is_below_mass_threshold),
            spare_cells,
        )

    def _cells(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells on each root-to-leaf path and the length of each path."""
        depths = self._first_leaf.searchsorted(leaves, side="right")
        offsets = group_offsets(depths)
        cells = np.empty(depths.sum(), np.int64)
        current_cells = leaves + self._first_class[depths] - 1
        for level in reversed(range(depths.max(initial=0))):
            active_paths = np.flatnonzero(depths > level)
            cells[offsets[active_paths] + level] = level_cells = current_cells[
                active_paths
            ]
            current_cells[active_paths] = (
                level_cells // WIDTH + self._first_leaf[level] - 1
            )
        return cells, depths

    def _leaf_edges(self, classes: np.ndarray) -> np.ndarray:
        """Return the leaf boundaries of each class: the first leaf under each cell, then the exclusive end."""
        levels = self._first_class.searchsorted(classes, side="right")[:, None] - 1
        positions = (classes[:, None] - self._first_class[levels]) * WIDTH + np.arange(
            WIDTH + 1
        )
        edges = np.full(positions.shape, self.n_leaves)
        for level, n_leaves in enumerate(np.diff(self._first_leaf)):
            is_unresolved = (levels <= level) & (edges == self.n_leaves)
            edges = np.where(
                is_unresolved & (positions < n_leaves),
                self._first_leaf[level] + positions,
                edges,
            )
            positions = np.where(
                is_unresolved, (positions - n_leaves) * WIDTH, positions
            )
        return edges


@dataclass(frozen=True)
class Vocabulary:
    """The head words in descending frequency order, and the class trees for the full vocabulary."""

    words: pa.StringArray
    counts: np.ndarray
    # Leaf 0 points to the tail tree, and leaf 1 + r is the word with rank r.
    head_tree: ClassTree
    # The last leaf is the unknown word.
    tail_tree: ClassTree
    n_tokens: int
    n_distinct: int

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank in the head (-1 if absent) and its hash."""
        hashes = hash_strings(words)
        return self._ranks(words, hashes), hashes

    def _ranks(self, words: pa.StringArray, word_hashes: np.ndarray) -> np.ndarray:
        """Look up one candidate rank per word by hash and verify it by string comparison, returning -1 on a miss."""
        if not len(self.words):
            return np.full(len(words), -1)
        hashes, ranks = self._by_hash
        # Search in ascending hash order for better CPU cache locality.
        order = word_hashes.argsort()
        candidates = np.empty(len(words), ranks.dtype)
        candidates[order] = ranks.take(
            hashes.searchsorted(word_hashes.take(order)), mode="clip"
        )
        return np.where(
            pc.equal(self.words.take(candidates), words).to_numpy(zero_copy_only=False),
            candidates,
            -1,
        )

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted head word hashes and their ranks. Arrow's built-in lookup would rebuild its index for every batch."""
        return np.unique(hash_strings(self.words), return_index=True)


def split_tokens(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.distinct))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([""])]), codes, words.counts + 1
    )


def count_tokens(docs_df: DataFrame) -> DataFrame:
    """Return each `word` and its total `count` across `docs_df`.

    Each batch is pre-aggregated and shuffled as one row per bucket, which is much cheaper than one row per word.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, codes, _ = split_tokens(batch["text"])
            buckets = (hash_strings(words) % _COUNT_BUCKETS).astype(np.int16)
            order = buckets.argsort(kind="stable")
            unique_buckets, sizes = np.unique(buckets, return_counts=True)
            yield pa.record_batch(
                {
                    "bucket": unique_buckets,
                    "words": pc.binary_join(as_lists(words.take(order), sizes), " "),
                    "counts": as_lists(
                        pa.array(np.bincount(codes)[order], pa.int32()), sizes
                    ),
                }
            )

    partial_df = map_texts(
        docs_df.select("text"),
        count_partition,
        "bucket short, words string, counts array<int>",
        4 * BATCH_BYTES,
    )
    return (
        partial_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_sum_word_counts, "word string, count long")
    )


def _sum_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts per word from rows sorted by bucket.

    The last bucket of a batch may continue in the next batch, so its partial sums are carried over.
    """
    carryover = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        counts = batch["counts"]
        exploded = pa.record_batch(
            {
                "word": pc.split_pattern(batch["words"], " ").flatten(),
                "count": counts.flatten().cast(pa.int64()),
                "bucket": buckets.repeat(counts.value_lengths().to_numpy()),
            }
        )
        grouped = pa.Table.from_batches([*carryover, exploded]).group_by(
            "word", use_threads=False
        )
        sums = grouped.aggregate([("count", "sum"), ("bucket", "one")])
        sums = pa.table(
            [sums["word"], sums["count_sum"], sums["bucket_one"]],
            schema=exploded.schema,
        )
        is_last_bucket = pc.equal(sums["bucket"], buckets[-1])
        carryover = sums.filter(is_last_bucket).to_batches()
        yield from sums.drop_columns("bucket").filter(
            pc.invert(is_last_bucket)
        ).to_batches()
    yield from (sums.drop_columns("bucket") for sums in carryover)


def build_vocabulary(
    counts: DataFrame, head_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Split `count_tokens` output into a head of at most `head_words` and a tail DataFrame (`word`, `count`, `leaf`).

    For the tail, only the number of words with each count is collected to the driver.
    """
    is_long = octet_length("word") > _MAX_HEAD_WORD_BYTES
    sorted_df = counts.orderBy(is_long, desc("count"), "word")
    sorted_df = materialize(
        sorted_df.withColumn("serial", monotonically_increasing_id())
    )
    partition_id = shiftright("serial", _ROW_BITS).cast("int")
    runs = sorted_df.groupBy(
        partition_id.alias("part"), is_long.alias("is_long"), "count"
    ).agg(count("*").alias("size"))
    runs = runs.toArrow().sort_by([("is_long", "ascending"), ("count", "descending")])
    partition_ids, long_word_mask, run_counts, sizes = (
        column.to_numpy() for column in runs.columns
    )

    n_head = min(head_words, int(sizes[~long_word_mask].sum()))
    partition_offsets = group_offsets(
        np.bincount(partition_ids, sizes).astype(np.int64)
    )
    rank = lit(partition_offsets.tolist())[partition_id] + col("serial") % (
        1 << _ROW_BITS
    )
    indexed_df = sorted_df.select("word", "count", (rank - n_head).alias("leaf"))
    head = indexed_df.filter(col("leaf") < 0).toArrow().sort_by("leaf")

    masses = run_counts + SMOOTHING
    head_sizes = np.diff(group_offsets(sizes).clip(max=n_head))
    tail_sizes = sizes - head_sizes
    # In an empty corpus the end token is also unseen, so it gets the same probability as the unknown word.
    n_unseen = 1 if len(sizes) else 2
    tail_tree = ClassTree(
        np.append(masses[tail_sizes > 0], SMOOTHING),
        np.append(tail_sizes[tail_sizes > 0], n_unseen),
    )
    head_tree = ClassTree(
        np.append(tail_tree.mass, masses[head_sizes > 0]),
        np.append(1, head_sizes[head_sizes > 0]),
    )
    words = head["word"].cast(pa.string()).combine_chunks()
    head_counts = head["count"].to_numpy()
    vocabulary = Vocabulary(
        words,
        head_counts,
        head_tree,
        tail_tree,
        int(run_counts @ sizes),
        int(sizes.sum()),
    )
    return vocabulary, indexed_df.filter(col("leaf") >= 0)
