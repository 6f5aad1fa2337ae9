"""Weighted shingles, their ProbMinHash signatures (Ertl, 2020) and their exact probability Jaccard similarity.

Shingles are word n-grams with A-Z lower-cased; a text with too few words is a single shingle. A shingle
that occurs n times has weight 1 + ln n. If no shingle repeats, the similarity equals the plain Jaccard index.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeferry.llm.arrays import (
    GOLDEN_RATIO_64,
    group_offsets,
    mix64,
    group_indices,
    concat_ranges,
    split_words,
    hash_strings,
)

_MAX_ARRIVALS_AT_ONCE = 64
# Number of low bits in each 64-bit random value that select the register. The rest determine the waiting time.
_REGISTER_BITS = np.uint64(24)


class Shingles(NamedTuple):
    """The distinct shingles of each text as flat arrays, with the number of shingles per text in `counts`."""

    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray


def weighted_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    words = split_words(pc.ascii_lower(texts))
    padded_lengths = np.maximum(words.counts, shingle_words)
    starts = group_offsets(padded_lengths)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(words.distinct)[
        words.codes
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64 + padded[shift : shift + starts[-1]]
        )

    n_windows = padded_lengths - shingle_words + 1
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], n_windows)])
    offsets = group_offsets(n_windows)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts[:-1]],
        1 + np.log(np.diff(run_starts)),
        np.diff(run_starts.searchsorted(offsets)),
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Return each text's signature: the hash of the first shingle to arrive in each of `size` registers.

    Each shingle is a Poisson process with its weight as the rate, seeded by its hash, and each arrival goes to
    a random register. Sampling stops for a shingle once its time exceeds every register's earliest arrival.
    The probability that two texts match in a register equals their probability Jaccard similarity.
    """
    n_texts = len(shingles.counts)
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    text_ids = group_indices(shingles.counts)
    hashes = shingles.hashes
    rates = shingles.weights
    last_times, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        arrivals = np.arange(
            n_drawn,
            n_drawn + min(1 + n_drawn // 4, _MAX_ARRIVALS_AT_ONCE),
            dtype=np.uint64,
        )
        bits = mix64(hashes + arrivals[:, None] * GOLDEN_RATIO_64)
        uniform = ((bits >> _REGISTER_BITS) + 0.5) / 2.0 ** (64 - _REGISTER_BITS)
        times = last_times - np.log(uniform).cumsum(axis=0) / rates
        offsets = (
            bits & ((np.uint64(1) << _REGISTER_BITS) - np.uint64(1))
        ) * np.uint64(size) >> _REGISTER_BITS
        registers = text_ids * size + offsets.view(np.int64)

        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, size).max(axis=1)[text_ids]
        )
        text_ids = text_ids[active]
        hashes = hashes[active]
        rates = rates[active]
        last_times = times[-1][active]
        n_drawn += len(arrivals)
    return signatures.reshape(n_texts, size)


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each text's signature, seeded with the band index."""
    hashes = np.arange(bands, dtype=np.uint64)
    for registers in np.split(signature, signature.shape[1] // bands, axis=1):
        hashes = mix64(hashes) ^ registers
    return mix64(hashes).view(np.int64)


def probability_jaccard(
    left_weights: np.ndarray,
    right_weights: np.ndarray,
    left_total: float,
    right_total: float,
) -> float:
    """Compute the similarity of two texts from each text's common-shingle weights and total weight."""
    order = np.argsort(left_weights / right_weights)
    left_weights = left_weights[order]
    right_weights = right_weights[order]
    left_suffix_sums = left_total - (np.cumsum(left_weights) - left_weights)
    right_prefix_sums = (
        right_total - right_weights.sum() + np.cumsum(right_weights) - right_weights
    )
    return float(
        (
            1 / (left_suffix_sums / left_weights + right_prefix_sums / right_weights)
        ).sum()
    )
