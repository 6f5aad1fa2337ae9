"""Low-cost preliminary checks that use HyperLogLog sketches or sampling to avoid full-table shuffles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lakeferry.functions.predicates import is_soft_deleted
from lakeferry.model import SLICE_COLUMN
from lakeferry.operators.combine import union_with_label
from lakeferry.operators.compare import (
    SIDES,
    union_sides,
    compare_groups,
    count_row_occurrences,
    count_per_side,
    is_side,
)

# 2^14 registers: about 8 kB per sketch and a standard error of 0.8 percent.
_SKETCH_BITS = 14
SAMPLE_SEED = 20240301


def _build_hll_sketch(condition: Column, *columns: str) -> Column:
    return hll_sketch_agg(when(condition, xxhash64(*columns)), _SKETCH_BITS)


def estimate_distinct_keys(
    published: DataFrame, target: DataFrame, business_key: Sequence[str]
) -> DataFrame:
    """Per slice, count each side's rows exactly and estimate the distinct keys of each side and of their union."""
    sketches = (
        union_sides(published, target, SLICE_COLUMN, *business_key)
        .dropna(subset=business_key)
        .groupBy(SLICE_COLUMN)
        .agg(
            *count_per_side("rows"),
            *(
                _build_hll_sketch(is_side(side), *business_key).alias(side)
                for side in SIDES
            ),
        )
    )
    return sketches.select(
        SLICE_COLUMN,
        "published_rows",
        "target_rows",
        *(hll_sketch_estimate(side).alias(f"{side}_keys") for side in SIDES),
        hll_sketch_estimate(hll_union(*SIDES)).alias("all_keys"),
    )


def profile_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per table, slice and column in one scan."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            hll_sketch_estimate(_build_hll_sketch(col(name).isNotNull(), name)).alias(
                "distinct_values"
            ),
        )
        for name in columns
    ]
    return (
        union_with_label(tables, "table_name", SLICE_COLUMN, *columns)
        .groupBy("table_name", SLICE_COLUMN)
        .agg(array(*profiles).alias("profiles"))
        .select("table_name", SLICE_COLUMN, inline("profiles"))
    )


def compare_sample(
    published: DataFrame,
    target: DataFrame,
    id_column: str,
    fraction: float,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """For a sampled `fraction` of ids, count each side's non-deleted rows and check whether the rows match.

    Ids are sampled by hash, so the sample is the same on both sides and across runs.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), id_column), 11) / float(
        2**53
    )
    in_sample = col(id_column).isNotNull() & (normalized_hash < fraction)
    occurrences = count_row_occurrences(
        published.filter(in_sample),
        target.filter(in_sample),
        counted=~is_soft_deleted(),
    )
    return compare_groups(occurrences, [id_column])
