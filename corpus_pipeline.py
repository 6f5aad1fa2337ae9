"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All but the last
preserve the document schema. Handling of nulls, duplicate rows and empty input follows the underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm.chunk_encoder import vocabulary_file
from lakeferry.llm.line_dedup import drop_repeated_lines
from lakeferry.llm.near_duplicates import drop_near_duplicates
from lakeferry.llm.packing import pack_documents
from lakeferry.llm.quality_rules import clean_documents
from lakeferry.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY
from lakeferry.llm.randomness import build_training_samples, train_randomness_model
from lakeferry.llm.secret_scan import mask_secrets
from lakeferry.runtime import make_scratch_path
from lakeferry.sources.dataset import Dataset


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are short, repetitive or lose too much content."""
    return clean_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, keeping each in only one document."""
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents."""
    return mask_secrets(docs, train_randomness_model(build_training_samples(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split the token ids into segments that pack into 2048-token sequences."""
    return pack_documents(docs, vocabulary_file(PACKING_VOCABULARY), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in shared scratch storage."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = Dataset(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
