"""Queries that apply each corpus operator to a full dataset table, with digests in place of long outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from lakeferry.llm import (
    byte_bpe,
    license_scan,
    line_dedup,
    maxent_lm,
    packing,
    quality_rules,
    secret_scan,
)
from lakeferry.llm.chunk_encoder import vocabulary_file
from lakeferry.llm.columns import in_fold_zero
from lakeferry.llm.near_duplicates import cluster_near_duplicates
from lakeferry.llm.prefix_forest import find_nearest_neighbours
from lakeferry.llm.quality_classifier import score_quality, train_classifier
from lakeferry.llm.randomness import build_training_samples, train_randomness_model
from lakeferry.sources.dataset import Dataset

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the pattern-based matches."""
    docs = Dataset(spark, sf_dir)["documents"]
    secrets = secret_scan.find_secrets(
        docs, train_randomness_model(build_training_samples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secrets.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the text and per-source boilerplate rules."""
    return quality_rules.evaluate_quality_rules(
        Dataset(spark, sf_dir)["documents"]
    ).drop("keep_runs", "row")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    docs = Dataset(spark, sf_dir)["documents"]
    return packing.pack_documents(
        docs, vocabulary_file(PACKING_VOCABULARY), END_OF_DOCUMENT
    ).drop("ids")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = Dataset(spark, sf_dir)["embeddings"]
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license phrase positions, all its license labels, and the highest match score."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    n_phrase_matches = size("places").cast("long")
    return license_scan.scan_licenses(Dataset(spark, sf_dir)["documents"]).select(
        "doc_id",
        "n_words",
        n_phrase_matches.alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        greatest(
            array_max("matches.score"), (n_phrase_matches > 0).cast("double")
        ).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and return each document's line counts and a digest of its remaining text."""
    docs = Dataset(spark, sf_dir)["documents"]
    deduplicated = line_dedup.apply_keep_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs)
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and maximum-entropy models fit on 90% of the corpus."""
    docs = Dataset(spark, sf_dir)["documents"]
    held_out = in_fold_zero(10)
    model = maxent_lm.train_language_model(docs.filter(~held_out))
    return maxent_lm.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a classifier trained on 80% of the labels."""
    tables = Dataset(spark, sf_dir)
    held_out = in_fold_zero(5)
    labels = (
        tables["labels"]
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scores = score_quality(
        tables["documents"], train_classifier(tables["documents"], labels)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the one to keep."""
    return cluster_near_duplicates(Dataset(spark, sf_dir)["documents"]).drop("row")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids, decoded text and offsets."""
    return byte_bpe.round_trip(
        Dataset(spark, sf_dir)["documents"], vocabulary_file(RANK_FILE)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        xxhash64("starts", "ends").alias("offsets_hash"),
    )
