"""A persisted Bloom filter of a target's keys, used to find missing keys without rescanning the target.

The filter is a table of 512-bit blocks. A key sets one bit in each of the eight words of one block, so the
filter is built with a bitwise OR aggregation and probed with a join. It never has to fit on a single machine.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from lakeferry.functions.predicates import null_as_false, is_soft_deleted
from lakeferry.model import BATCH
from lakeferry.runtime import BROADCAST_ROW_LIMIT
from lakeferry.sources.files import Folder

# Gives a false positive rate of about 1 in 500.
BITS_PER_KEY = 14

_WORDS = tuple(f"_word{index}" for index in range(8))
_BLOCK_SCHEMA = ", ".join(f"{name} bigint" for name in ("_block", *_WORDS))


def _block(key: Sequence[str], block_count: int) -> Column:
    return pmod(xxhash64(lit("block"), *key), lit(block_count))


def _key_bit_masks(key: Sequence[str]) -> dict[str, Column]:
    """Return a single-bit mask per word, with each bit position taken from six bits of the key's hash."""
    key_hash = xxhash64(lit("bits"), *key)
    one = lit(1).cast("bigint")
    return {
        word: call_function(
            "shiftleft",
            one,
            shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_WORDS)
    }


class KeySummary:
    """A split block Bloom filter of a target's keys, stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        metadata = json.loads(Folder(spark, path).read_text("summary.json"))
        self.key: list[str] = metadata["key"]
        self._block_count: int = metadata["blocks"]
        self._blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")

    @classmethod
    def build(cls, target: DataFrame, key: Sequence[str], path: str) -> "KeySummary":
        """Build a Bloom filter of all non-null keys in `target` and write it to the new directory `path`."""
        block_count = max(
            1, math.ceil(target.count() * BITS_PER_KEY / (64 * len(_WORDS)))
        )
        word_aggs = [
            bit_or(mask).alias(word) for word, mask in _key_bit_masks(key).items()
        ]
        blocks = (
            target.dropna(subset=key)
            .groupBy(_block(key, block_count).alias("_block"))
            .agg(*word_aggs)
        )
        blocks.write.parquet(f"{path}/blocks")
        Folder(target.sparkSession, path).write_text(
            "summary.json", json.dumps({"key": key, "blocks": block_count})
        )
        return cls(target.sparkSession, path)

    def missing_keys(
        self, published: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT
    ) -> DataFrame:
        """Return keys of non-deleted `published` rows that were definitely not in the target at build time.

        A filter of at most `broadcast_limit` blocks is broadcast, so only rows with missing keys are shuffled.
        For a larger filter, rows are aggregated by key first, so a hot key is probed only once.
        """
        live_rows = published.filter(~is_soft_deleted()).dropna(subset=self.key)
        if self._block_count <= broadcast_limit:
            return self._per_key(self._absent(live_rows, broadcast(self._blocks)))
        return self._absent(self._per_key(live_rows), self._blocks)

    def _absent(self, df: DataFrame, blocks: DataFrame) -> DataFrame:
        all_bits_set = least(
            *(
                col(word).bitwiseAND(mask) != 0
                for word, mask in _key_bit_masks(self.key).items()
            )
        )
        joined = df.withColumn("_block", _block(self.key, self._block_count)).join(
            blocks, "_block", "left"
        )
        return joined.filter(~null_as_false(all_bits_set)).select(df.columns)

    def _per_key(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            count("*").alias("published_rows"), F.min(BATCH).alias("first_batch")
        )
