"""Approximate nearest-neighbour search by Euclidean distance, using a hash-prefix forest.

Implements the LSH Forest of Bawa, Condie and Ganesan (2005). Rows are hash-partitioned into shards of bounded
size, each shard builds its own index, and every query block is searched against every shard.

Rows are ignored if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
component. Only vectors of equal dimension are compared. Duplicate rows count once, and an id with several
vectors is ranked by its nearest one. Rows with the query's own id are excluded. Ties go to the smaller id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from lakeferry.llm.arrays import concat_ranges
from lakeferry.llm.workers import distribute_package

_HASH_BITS = 64
# Bit masks for the hash suffix, indexed by prefix length.
_SUFFIX_MASKS = np.array(
    [(1 << (_HASH_BITS - depth)) - 1 for depth in range(_HASH_BITS + 1)], np.uint64
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """LSH Forest index and search settings.

    A search widens until a true neighbour is found with probability `recall`; a value of 1 makes it exact.
    More `trees` reach that recall with fewer candidates, at a cost of 12 bytes per tree per row. `shard_rows`
    and `block_queries` bound the data held by each task.
    """

    trees: int = 128
    recall: float = 0.95
    shard_rows: int = 50_000
    min_shards: int = 8
    block_queries: int = 50_000
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the top `k` neighbours found per query: `query_id`, 1-based `rank`, `vec_id` and exact distance `score`.

    Both inputs must have a long `vec_id` column and an array `embedding` column.
    """
    distribute_package(vectors.sparkSession)
    n_shards = max(
        settings.min_shards, math.ceil(vectors.count() / settings.shard_rows)
    )
    n_blocks = max(1, math.ceil(queries.count() / settings.block_queries))
    # A shard rarely holds more than this many of a query's top k, so the recall target only needs to cover these.
    recall_k = k if settings.recall >= 1 else min(k, math.ceil(2 * k / n_shards) + 1)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOURS_SCHEMA.empty_table()
        forest = _Forest(shard["vec_id"].to_numpy(), _to_matrix(shard), settings)
        query_ids = block["vec_id"].to_numpy()
        ids, distances = zip(
            *forest.search(query_ids, _to_matrix(block), k, recall_k), strict=True
        )
        repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(distances)],
            _NEIGHBOURS_SCHEMA,
        )

    group_keys = ("dimensions", "shard", "block")
    vector_shards = _assign_partitions(vectors, "shard", n_shards).withColumn(
        "block", _explode_partition_ids(n_blocks)
    )
    query_blocks = _assign_partitions(queries, "block", n_blocks).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    cogrouped = vector_shards.groupBy(*group_keys).cogroup(
        query_blocks.groupBy(*group_keys)
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )

    nearest = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return nearest.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> float:
    """Return recall@k for `settings` against an exhaustive search, or 1 if there are no neighbours."""
    exact = find_nearest_neighbours(
        vectors, queries, k, replace(settings, trees=1, recall=1.0)
    )
    approx = find_nearest_neighbours(vectors, queries, k, settings).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    recall = (
        exact.join(approx, ["query_id", "vec_id"], "left")
        .agg(avg(zeroifnull("found")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


class _Forest:
    """LSH index for one shard. Each tree sorts the rows by a random-hyperplane hash of the mean-centred vectors."""

    _QUERIES_AT_ONCE = 64

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._centre = vectors.mean(axis=0)
        radii = np.linalg.norm(vectors - self._centre, axis=1)
        self._radii = radii.min(), radii.max()
        shape = (settings.trees, vectors.shape[1], _HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(shape)
        self._hashes = self._hash(vectors)
        self._rows = np.concatenate(
            [tree.argsort().astype(np.int32) for tree in self._hashes]
        )
        self._hashes.sort(axis=1)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, recall_k: int
    ) -> Iterator[tuple]:
        """Yield the ids and distances of the `k` nearest rows found for each query."""
        for start in range(0, len(queries), self._QUERIES_AT_ONCE):
            batch = slice(start, start + self._QUERIES_AT_ONCE)
            for query_id, query, low, high in zip(
                ids[batch], queries[batch], *self._descend(queries[batch]), strict=True
            ):
                yield self._ascend(query_id, query, low, high, k, recall_k)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self._centre
        hashes = np.empty((len(self._planes), len(vectors)), np.uint64)
        for tree, planes in zip(hashes, self._planes, strict=True):
            tree[:] = np.packbits(centred @ planes > 0, axis=1).view(">u8")[:, 0]
        return hashes

    def _descend(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of `_rows` matching the query's hash prefix, for each query, prefix length and tree."""
        low, high = [], []
        for tree_idx, (tree, hashes) in enumerate(
            zip(self._hashes, self._hash(queries), strict=True)
        ):
            low.append(
                tree_idx * len(tree)
                + tree.searchsorted(hashes[:, None] & ~_SUFFIX_MASKS, "left")
            )
            high.append(
                tree_idx * len(tree)
                + tree.searchsorted(hashes[:, None] | _SUFFIX_MASKS, "right")
            )
        return np.stack(low, axis=2), np.stack(high, axis=2)

    def _ascend(
        self,
        query_id: int,
        query: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        recall_k: int,
    ) -> tuple:
        """Find the top `k`, starting at the longest prefix match in any tree and shortening it in all trees together."""
        seen = self._ids == query_id
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        for depth in np.flatnonzero((high > low).any(axis=1))[::-1]:
            matched = np.zeros_like(seen)
            matched[self._rows[concat_ranges(low[depth], high[depth] - low[depth])]] = (
                True
            )
            new_rows = np.flatnonzero(matched & ~seen)
            seen |= matched
            ids = np.concatenate([ids, self._ids[new_rows]])
            distances = np.concatenate(
                [
                    distances,
                    np.sqrt(np.square(self._vectors[new_rows] - query).sum(axis=1)),
                ]
            )
            if len(ids) < k:
                continue
            candidates = np.flatnonzero(
                distances <= np.partition(distances, k - 1)[k - 1]
            )
            top_k = candidates[np.lexsort((ids[candidates], distances[candidates]))[:k]]
            ids, distances = ids[top_k], distances[top_k]
            collision_prob = (
                self._least_agreement(query, distances[recall_k - 1]) ** depth
            )
            if (1 - collision_prob) ** self._settings.trees < 1 - self._settings.recall:
                break
        return ids, distances

    def _least_agreement(self, query: np.ndarray, distance: float) -> float:
        """Return the per-bit collision probability at the widest possible angle to a row within `distance` of `query`."""
        query_norm = np.linalg.norm(query - self._centre)
        radius = min(
            max(math.sqrt(max(query_norm**2 - distance**2, 0)), self._radii[0]),
            self._radii[1],
        )
        if query_norm * radius == 0:
            return 0.0
        cosine = (query_norm**2 + radius**2 - distance**2) / (2 * query_norm * radius)
        return 1 - math.acos(min(max(cosine, -1), 1)) / math.pi


def _assign_partitions(
    vectors: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    """Drop invalid and duplicate rows, then add a hash partition id as `partition_col`."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    valid_df = vectors.filter(is_valid).select("vec_id", "embedding").distinct()
    return valid_df.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").alias("vector"),
        size("embedding").alias("dimensions"),
        pmod(xxhash64("vec_id", "embedding"), lit(n_partitions))
        .cast("int")
        .alias(partition_col),
    )


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
