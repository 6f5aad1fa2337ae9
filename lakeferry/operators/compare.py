"""Compare a published table with its target as multisets of rows.

The two sides are unioned and aggregated rather than joined. This needs only one shuffle, treats nulls
as equal, and lets partial aggregation combine duplicate rows before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    sha2,
    shiftrightunsigned,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructField

from lakeferry.functions.text import LOSSLESS_JSON_OPTIONS
from lakeferry.operators.combine import union_all

SIDES = ("published", "target")

# Subject -> (published table, target table).
TablePairs = Mapping[str, tuple[DataFrame, DataFrame]]

_HASH_SEEDS = (1, 2)
# Hashes are summed in chunks of this many bits, so a bigint can sum two trillion rows without overflow.
_SUMMED_BITS = 22


def union_sides(
    published_df: DataFrame, target_df: DataFrame, *columns: str
) -> DataFrame:
    """Union both tables on `columns` (all by default), tagging each row with its origin for `is_side`."""
    selected_columns = columns or published_df.columns
    return published_df.select(
        *selected_columns, lit(True).alias("_published")
    ).unionByName(target_df.select(*selected_columns, lit(False).alias("_published")))


def union_table_pairs(pairs: TablePairs, *columns: str) -> DataFrame:
    """Apply `union_sides` to each pair and union the results, adding a `subject` column."""
    return union_all(
        union_sides(*pair, *columns).withColumn("subject", lit(subject))
        for subject, pair in pairs.items()
    )


def is_side(side: str) -> Column:
    """Return a predicate that selects the `published` or `target` rows in the output of `union_sides`."""
    return {"published": col("_published"), "target": ~col("_published")}[side]


def count_per_side(suffix: str, condition: Column | None = None) -> list[Column]:
    """Build the aggregates `published_<suffix>` and `target_<suffix>`, counting rows that match `condition`."""
    condition = lit(True) if condition is None else condition
    return [
        count_if(is_side(side) & condition).alias(f"{side}_{suffix}") for side in SIDES
    ]


def count_row_occurrences(
    published_df: DataFrame, target_df: DataFrame, counted: Column | None = None
) -> DataFrame:
    """Return each distinct row with its `published_copies` and `target_copies`, 0 unless it matches `counted`."""
    return (
        union_sides(published_df, target_df)
        .groupBy(*published_df.columns)
        .agg(*count_per_side("copies", counted))
    )


def compare_groups(occurrences_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of `count_row_occurrences` into each group's row count per side and an `identical` flag."""
    return occurrences_df.groupBy(*keys).agg(
        *(F.sum(f"{side}_copies").alias(f"{side}_rows") for side in SIDES),
        bool_and(col("published_copies") == col("target_copies")).alias("identical"),
    )


def _build_hash_inputs(field: StructField) -> list[Column]:
    """Encode nulls and nested values explicitly, because Spark's hashes skip nulls and flatten nested values."""
    value = col(field.name)
    return [
        value.isNull(),
        (
            value
            if isinstance(field.dataType, AtomicType)
            else to_json(value, LOSSLESS_JSON_OPTIONS)
        ),
    ]


def compute_digests(
    df: DataFrame, keys: Sequence[str], covered: Column | None = None
) -> DataFrame:
    """Return each group's total row count (`rows`) and a `digest` of the rows that match `covered`.

    The digest sums 128 bits of hash per row. Sums are order-independent, count every duplicate (unlike
    XOR) and are partially aggregated before the shuffle, so no input rows are shuffled.
    """
    hash_inputs = [
        column for field in df.schema for column in _build_hash_inputs(field)
    ]
    covered = lit(True) if covered is None else covered
    hashes = {
        f"_hash{seed}": when(covered, xxhash64(lit(seed), *hash_inputs))
        for seed in _HASH_SEEDS
    }
    chunk_sums = [
        F.sum(shiftrightunsigned(name, offset).bitwiseAND(2**_SUMMED_BITS - 1))
        for name in hashes
        for offset in range(0, 64, _SUMMED_BITS)
    ]
    return (
        df.withColumns(hashes)
        .groupBy(*keys)
        .agg(
            count("*").alias("rows"),
            sha2(concat_ws(":", count_if(covered), *chunk_sums), 256).alias("digest"),
        )
    )


def compare_digests(
    published_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two `compute_digests` results side by side, flagging the groups with identical digests."""
    return (
        union_sides(published_df, target_df)
        .groupBy(*keys)
        .agg(
            *(
                F.sum(when(is_side(side), col("rows")).otherwise(0)).alias(
                    f"{side}_rows"
                )
                for side in SIDES
            ),
            *(
                F.max(when(is_side(side), col("digest"))).alias(f"{side}_digest")
                for side in SIDES
            ),
        )
        .withColumn(
            "identical", col("published_digest").eqNullSafe(col("target_digest"))
        )
    )
