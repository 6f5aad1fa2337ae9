"""Upsert a batch by business key, so that corrections replace older versions instead of being appended."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, lit

from lakeferry.model import BATCH, SLICE_COLUMN
from lakeferry.operators.combine import look_up
from lakeferry.operators.versions import merge_versions, get_latest_versions_by_range
from lakeferry.runtime import broadcast_if_within_limit, materialize
from lakeferry.sinks.parquet_table import Layout, ParquetTable

log = logging.getLogger(__name__)


def keyed_layout(business_key: Sequence[str]) -> Layout:
    """Return the layout for a target that is updated by key: each file holds a key range within one slice."""
    return Layout(SLICE_COLUMN, business_key, ranged=True)


class ChangedKeys:
    """Filters target rows by the keys in `versions_df`, which must be materialized and have one row per key."""

    def __init__(self, versions_df: DataFrame, business_key: Sequence[str]):
        self._key = [SLICE_COLUMN, *business_key]
        leading_key = col(business_key[0])
        bounds = (agg_fn(leading_key).cast("string") for agg_fn in (F.min, F.max))
        key_count, self.slices, min_key, max_key = versions_df.agg(
            count("*"), collect_set(SLICE_COLUMN), *bounds
        ).first()
        key_type = versions_df.select(leading_key).schema[0].dataType
        self._in_bounds = leading_key.between(
            lit(min_key).cast(key_type), lit(max_key).cast(key_type)
        )
        self._keys = broadcast_if_within_limit(versions_df.select(self._key), key_count)

    def matching(self, target_df: DataFrame) -> DataFrame:
        """Return the rows that match a changed key. The min/max filter is pushed down to skip other key ranges."""
        return look_up(
            target_df.filter(self._in_bounds), self._keys, self._key, "semi"
        ).select(target_df.columns)

    def others(self, target_df: DataFrame) -> DataFrame:
        return look_up(target_df, self._keys, self._key, "anti").select(
            target_df.columns
        )


def merge_batch(
    published_df: DataFrame,
    target: ParquetTable,
    business_key: Sequence[str],
    batch_id: str,
) -> int:
    """Upsert one batch across all slices into `target` and return the number of rows with a null key column.

    Those rows are not loaded. Only files containing one of the batch's keys are rewritten, which are few if
    the target uses `keyed_layout`. Other rows in those files bypass the merge and keep their key ranges.
    """
    key_columns = [SLICE_COLUMN, *business_key]
    batch_df = published_df.filter(col(BATCH) == batch_id)
    versions_df = materialize(get_latest_versions_by_range(batch_df, key_columns))
    changed_keys = ChangedKeys(versions_df, business_key)
    has_keyed_layout = target.layout == keyed_layout(list(business_key))
    target.rewrite(
        lambda target_df: merge_versions(
            target_df,
            versions_df,
            key_columns,
            batch_id,
            matched=True,
            ranged=has_keyed_layout,
        ),
        changed_keys.slices,
        affected=changed_keys.matching,
        only_affected=True,
        arranged=has_keyed_layout,
    )

    null_key_count = batch_df.filter(
        greatest(*(col(name).isNull() for name in key_columns))
    ).count()
    log.log(
        logging.WARNING if null_key_count else logging.INFO,
        "%d rows of %s have a null key",
        null_key_count,
        batch_id,
    )
    return null_key_count
