"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

Two texts match if they share a band and their probability Jaccard similarity (see `probminhash`) meets the
threshold. Meeting it with all weights set to 1 also counts, so repeating a passage cannot hide a duplicate.
Clusters are the connected components of all matches; no matches are dropped by a size limit.

Null, empty and whitespace-only texts are duplicates of each other. Texts are shingled without truncation.
Each row is clustered by its own text, so ids may be null or duplicated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from lakeferry.llm.arrays import as_lists
from lakeferry.llm.columns import doc_id_as_long, text_or_empty
from lakeferry.llm.components import connected_components
from lakeferry.llm.documents import row_key, join_decisions
from lakeferry.llm.probminhash import band_hashes, compute_signatures, weighted_shingles
from lakeferry.llm.tiles import link_clusters
from lakeferry.llm.workers import BATCH_BYTES, map_texts
from lakeferry.runtime import BROADCAST_ROW_LIMIT, broadcast_if_small, materialize

# Fixed cost added to each text's byte length to limit the number of short texts in a chunk.
_TEXT_OVERHEAD_BYTES = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """LSH settings. With 25 bands of 5 registers, the false-negative rate at the 0.8 threshold is 1 in 20,000."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    # Approximate size of a chunk of texts. Each verification task compares two chunks.
    chunk_bytes: int = 512 << 10


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the cluster's minimum id), `class_size`, `keep` and `row` (see `row_key`) per row.

    `keep` is true for exactly one row per cluster, which has the minimum id. Exact duplicates are collapsed
    first. A linear pass then merges near-duplicate groups of any size, and an exhaustive pass compares only
    texts that share a bucket but are still in different clusters.
    """
    signatures = materialize(
        _compute_signatures(docs, similarity).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    nodes = materialize(
        signatures.groupBy("digest").agg(
            F.min("serial").alias("node"), first("bands").alias("bands")
        )
    )
    collisions = materialize(_find_bucket_collisions(nodes))
    texts = materialize(_get_candidate_texts(docs, nodes, collisions))

    first_pass = _verify_candidates(
        _build_leader_tiles(collisions, texts, similarity.chunk_bytes),
        texts,
        similarity,
    )
    second_pass = _verify_candidates(
        _build_remainder_tiles(collisions, texts, first_pass, similarity.chunk_bytes),
        texts,
        similarity,
    )
    clusters = _with_root(nodes.select("digest", "node"), first_pass).select(
        "digest", col("root").alias("node")
    )
    clusters = _with_root(clusters, second_pass).select("digest", "root")

    members = materialize(
        signatures.join(clusters, "digest").select("row", "serial", "root")
    )
    doc_id = col("row.doc_id")
    summaries = members.groupBy("root").agg(
        F.min(doc_id).alias("class_id"),
        count("*").alias("class_size"),
        F.min(struct(doc_id.isNull(), "row", "serial"))["serial"].alias("keeper"),
    )
    keep = col("serial") == col("keeper")
    return members.join(materialize(summaries), "root").select(
        doc_id, "class_id", "class_size", keep.alias("keep"), "row"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the minimum id per cluster and preserving all columns."""
    representatives = (
        cluster_near_duplicates(docs, similarity).filter("keep").select("row")
    )
    return (
        join_decisions(docs, representatives, row_key(), "left_semi")
        .dropDuplicates(["row"])
        .select("doc.*")
    )


def _digest() -> Column:
    return unhex(md5(text_or_empty())).alias("digest")


def _compute_signatures(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = weighted_shingles(batch["text"], similarity.shingle_words)
            hashes = band_hashes(
                compute_signatures(shingles, similarity.bands * similarity.band_size),
                similarity.bands,
            )
            bands = as_lists(hashes.ravel(), np.full(len(batch), similarity.bands))
            yield pa.record_batch(
                {"row": batch["row"], "digest": batch["digest"], "bands": bands}
            )

    keyed_docs = docs.select(doc_id_as_long(), "text").select(
        row_key(), _digest(), "text"
    )
    schema = "row struct<doc_id: long, content: long>, digest binary, bands array<long>"
    return map_texts(keyed_docs, hash_partition, schema, BATCH_BYTES // 4)


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return `node`, `bucket` and `leader` (the bucket's minimum node) for buckets with more than one text."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return members.join(
        broadcast_if_small(buckets.filter(col("size") > 1).drop("size")), "bucket"
    )


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Return `node`, `bands`, `text` and `cost` for only the texts that need verification."""
    candidates = broadcast_if_small(
        nodes.join(collisions, "node", "left_semi"), BROADCAST_ROW_LIMIT // 5
    )
    texts = docs.select(_digest(), text_or_empty().alias("text")).join(
        candidates, "digest"
    )
    distinct_texts = texts.select(
        "node", "bands", make_valid_utf8("text").alias("text")
    ).distinct()
    return distinct_texts.withColumn(
        "cost", octet_length("text") + _TEXT_OVERHEAD_BYTES
    )


def _build_leader_tiles(
    collisions: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Group texts by their minimum bucket leader and build tiles that each hold the leader and one chunk of its group."""
    members = (
        collisions.filter(col("node") != col("leader"))
        .groupBy("node")
        .agg(F.min("leader").alias("pool"))
    )
    members = members.join(texts.select("node", "cost"), "node")
    pools = materialize(
        members.groupBy("pool").agg(_chunks(col("cost"), chunk_bytes).alias("chunks"))
    )
    assignments = members.join(pools, "pool").select(
        "pool", _chunk_of_node("chunks").alias("tile"), "node"
    )
    leaders = pools.select(
        "pool", explode(_index_range("chunks")).alias("tile"), col("pool").alias("node")
    )
    return assignments.unionByName(leaders).withColumns(
        {"root": col("node"), "probe": lit(True), "target": lit(True)}
    )


def _build_remainder_tiles(
    collisions: DataFrame, texts: DataFrame, clusters: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Build tiles covering every pair of texts that share a bucket but are not yet in the same cluster.

    Each such bucket is assigned to the pool of its largest cluster, so a text is not shuffled once per band.
    Chunks outside that cluster are compared with all chunks in the pool; chunks inside it are never compared
    with each other.
    """
    costs = materialize(_with_root(texts.select("node", "cost"), clusters))
    node_stats = costs.join(
        materialize(costs.groupBy("root").agg(count("*").alias("size"))), "root"
    )
    members = materialize(collisions.join(node_stats, "node"))
    buckets = members.groupBy("bucket").agg(
        F.max(struct("size", "root"))["root"].alias("pool"),
        (F.min("root") != F.max("root")).alias("mixed"),
    )
    pool_members = (
        members.join(materialize(buckets.filter("mixed")), "bucket")
        .select("pool", "node", "root", "cost")
        .distinct()
    )

    is_outer = col("root") != col("pool")
    pools = pool_members.groupBy("pool").agg(
        _chunks(when(is_outer, col("cost")), chunk_bytes).alias("outer"),
        _chunks(when(~is_outer, col("cost")), chunk_bytes).alias("inner"),
    )
    chunk_id = when(is_outer, _chunk_of_node("outer")).otherwise(
        col("outer") + _chunk_of_node("inner")
    )
    n_paired_chunks = when(is_outer, col("outer") + col("inner")).otherwise(
        col("outer")
    )
    chunked = pool_members.join(materialize(pools), "pool").withColumns(
        {"own": chunk_id, "partners": n_paired_chunks}
    )
    return chunked.withColumn("other", explode(_index_range("partners"))).select(
        "pool",
        (greatest("own", "other") * col("outer") + least("own", "other")).alias("tile"),
        "node",
        "root",
        (col("own") <= col("other")).alias("probe"),
        (col("own") >= col("other")).alias("target"),
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Verify the candidate pairs in each tile and return the connected components of the matches."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return link_clusters(tile, similarity.shingle_words, similarity.threshold)

    tiles = assignments.join(texts, "node").groupBy("pool", "tile")
    return connected_components(tiles.applyInArrow(verify_tile, "node long, root long"))


def _with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _chunks(cost: Column, chunk_bytes: int) -> Column:
    return ceil(F.sum(cost) / chunk_bytes)


def _chunk_of_node(chunk_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(chunk_count_col))


def _index_range(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)
