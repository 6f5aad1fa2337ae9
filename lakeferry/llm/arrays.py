"""Vectorised helpers for text batches. Ragged data is stored as a flat array of values plus per-text counts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch: `codes` index into `distinct`, and `counts` holds each text's word count."""

    distinct: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    flat_tokens = tokens.flatten()
    is_word = pc.binary_length(flat_tokens).to_numpy() > 0
    encoded = flat_tokens.filter(is_word).dictionary_encode()
    counts = np.diff(group_offsets(is_word)[tokens.offsets.to_numpy()])
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each text."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a string or binary array by splitting `data` at the given byte `offsets`."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def as_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(group_offsets(counts), pa.int32()), values)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts` and have lengths `counts`."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each group in double precision. Empty groups sum to 0."""
    return np.bincount(group_indices(counts), values, len(counts)).astype(np.float64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer to uint64 values, so that every output bit depends on every input bit."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = utf8_bytes(strings)
    positional_hashes = mix64(
        ((concat_ranges(0, np.diff(offsets)) << 8) | data).view(np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(positional_hashes)])
    return mix64(np.diff(prefix_sums[offsets]))
