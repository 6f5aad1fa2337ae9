"""Byte-level BPE from a rank file: encoding with the `tokenizers` library, offsets, and decoding.

All three operators are projections without a shuffle. Each row is processed independently and without truncation,
so `doc_id` may be null or duplicated. Null text is treated as empty, and null `ids` decode to an empty string.
"""

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from lakeferry.llm.arrays import as_lists, group_offsets, from_bytes, utf8_bytes
from lakeferry.llm.chunk_encoder import ChunkEncoder
from lakeferry.llm.columns import doc_id_as_long
from lakeferry.llm.workers import map_texts, distribute_package

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# `tokenizers` maps bytes to characters: visible Latin-1 bytes to themselves, the rest to U+0100 and above.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_CHARACTER_OF_BYTE = {
    byte: 0x100 + index for index, byte in enumerate(_INVISIBLE_BYTES)
}
_BYTE_OF_CHARACTER = {character: byte for byte, character in _CHARACTER_OF_BYTE.items()}

_ENCODED = "doc_id long, ids array<int>, starts array<int>, ends array<int>"


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids`, and their `starts` and `ends` offsets in code points.

    When a character's bytes are split across tokens, each token's offsets span the whole character.
    """
    ranks = _broadcast_ranks(docs, rank_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_get_codec(ranks.value).encode, batches)

    return map_texts(docs.select(doc_id_as_long(), "text"), encode_batches, _ENCODED)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id`, the raw bytes as `decoded`, and their string form as `text`.

    Bytes are concatenated before UTF-8 decoding, so characters that span tokens are preserved. Truncated
    characters and null or unknown token ids become U+FFFD in `text`.
    """
    ranks = _broadcast_ranks(encoded, rank_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(ranks.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["ids"])}
            )

    distribute_package(encoded.sparkSession)
    return _with_text(
        encoded.select(doc_id_as_long(), "ids").mapInArrow(
            decode_batches, "doc_id long, decoded binary"
        )
    )


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode each row in a single Python pass, returning the columns of both `encode` and `decode`."""
    ranks = _broadcast_ranks(docs, rank_file)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(ranks.value)
        for encoded in map(codec.encode, batches):
            yield encoded.append_column("decoded", codec.decode(encoded["ids"]))

    return _with_text(
        map_texts(
            docs.select(doc_id_as_long(), "text"),
            round_trip_batches,
            f"{_ENCODED}, decoded binary",
        )
    )


def tokenizer_from_ranks(rank_lines: bytes) -> Tokenizer:
    """Build a tokenizer from `<Base64 token> <rank>` lines. Merges are ordered by the rank of the merged token."""
    vocabulary = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(_CHARACTER_OF_BYTE): int(rank)
        for token, rank in map(bytes.split, rank_lines.splitlines())
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split_index in range(1, len(token))
        if token[:split_index] in vocabulary and token[split_index:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class _Codec:
    """Encodes and decodes one Arrow batch at a time."""

    def __init__(self, tokenizer: Tokenizer):
        self._encoder = ChunkEncoder(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._unknown = max(vocabulary.values()) + 1
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(_BYTE_OF_CHARACTER).encode(
                "latin-1"
            )
        self._pieces = pa.array(token_bytes, pa.binary())
        self._piece_bytes = pc.binary_length(self._pieces).to_numpy()

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = self._encoder.encode(batch["text"])
        starts, ends = self._offsets(batch["text"], ids)
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "starts": starts, "ends": ends}
        )

    def _offsets(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        data, text_offsets = utf8_bytes(texts)
        cumulative_chars = group_offsets(data & 0xC0 != 0x80).astype(np.int32)
        token_offsets = group_offsets(self._piece_bytes[ids.flatten().to_numpy()])
        counts = ids.value_lengths().to_numpy()
        text_char_starts = np.repeat(cumulative_chars[text_offsets[:-1]], counts)
        starts = cumulative_chars[token_offsets[:-1] + 1] - 1 - text_char_starts
        return as_lists(starts, counts), as_lists(
            cumulative_chars[token_offsets[1:]] - text_char_starts, counts
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        token_bytes = self._pieces.take(
            np.where(
                (flat_ids < 0) | (flat_ids > self._unknown), self._unknown, flat_ids
            )
        )
        data, token_offsets = utf8_bytes(token_bytes.view(pa.string()))
        return from_bytes(
            pa.binary(),
            data,
            token_offsets[group_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )


@lru_cache(maxsize=1)
def _get_codec(rank_lines: bytes) -> _Codec:
    """Return the worker's cached codec, so that previously encoded words are reused across tasks."""
    return _Codec(tokenizer_from_ranks(rank_lines))


def _with_text(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


def _broadcast_ranks(df: DataFrame, rank_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
