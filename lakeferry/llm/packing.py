"""Packs tokenised documents by concatenating their token ids and splitting them into fixed-length training sequences.

Only the last sequence can be short. Rows are packed individually in storage order, so document ids may be null
or duplicated. A null or empty text produces only the end token; a long text spans multiple sequences.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)
from tokenizers import Tokenizer

from lakeferry.llm.arrays import group_offsets, from_bytes
from lakeferry.llm.chunk_encoder import ChunkEncoder
from lakeferry.llm.columns import doc_id_as_long
from lakeferry.llm.workers import BATCH_BYTES, map_texts
from lakeferry.runtime import (
    broadcast_if_within_limit,
    materialize,
    create_local_dataframe,
)

SEQUENCE_TOKENS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    Each segment has `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, its `sequence_id`
    and `offset` in that sequence, its token `ids` as little-endian uint32 values, and their checksum `ids_crc32`.

    The first pass tokenises and counts within each partition. Its result is materialised so that task retries
    cannot change offsets. One total per partition is collected, and the second pass adds their prefix
    sums. No tokens are shuffled. See `ChunkEncoder` for supported tokenizers.
    """
    tokenised = materialize(
        _tokenize_documents(docs, tokenizer_file, eos_id).withColumn(
            "part", spark_partition_id()
        )
    )
    totals = dict(sorted(tokenised.groupBy("part").agg(F.sum("doc_tokens")).collect()))
    partition_offsets = zip(
        totals, accumulate(totals.values(), initial=0), strict=False
    )
    offsets_df = create_local_dataframe(
        docs.sparkSession, partition_offsets, "part int, part_begin long"
    )

    doc_start = col("part_begin") + col("begin_in_part")
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        _integer_divide(doc_start, sequence_tokens),
        _integer_divide(doc_end - 1, sequence_tokens),
    )
    segments = tokenised.join(
        broadcast_if_within_limit(offsets_df, len(totals)), "part"
    ).withColumn("sequence_id", explode(sequence_ids))

    sequence_start = col("sequence_id") * sequence_tokens
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_tokens) - segment_start
    ids = col("ids").substr(
        (start * _TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    return segments.withColumn("ids", ids).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        "ids",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, padded `ids` and document `boundaries`."""
    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            concatenated_ids, sequence_tokens * _TOKEN_ID_DTYPE.itemsize, padding
        ).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize_documents(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        batch_offset = 0
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            counts = encoded.value_lengths().to_numpy()
            ids = np.insert(
                encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
                np.cumsum(counts),
                eos_id,
            )
            doc_offsets = group_offsets(counts + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "begin_in_part": batch_offset + doc_offsets[:-1],
                    "doc_tokens": np.diff(doc_offsets),
                    "ids": from_bytes(
                        pa.binary(), ids, doc_offsets * _TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )
            batch_offset += len(ids)

    schema = "doc_id long, begin_in_part long, doc_tokens long, ids binary"
    return map_texts(
        docs.select(doc_id_as_long(), "text"),
        tokenize_partition,
        schema,
        2 * BATCH_BYTES,
    )


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> ChunkEncoder:
    """Build the encoder, cached per worker so that already encoded words are reused across tasks."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return ChunkEncoder(tokenizer)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
