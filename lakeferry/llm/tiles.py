"""Exact verification of near-duplicate candidates, one tile of texts at a time.

Each row of a tile has a `text`, its LSH `bands`, the `root` of its current cluster, and the flags
`probe` and `target`. Each probe is compared with the targets that share a band with it, skipping those already
in its cluster. A tile of duplicates therefore takes one comparison per text, and candidate pairs are never emitted.
"""

import numpy as np
import pyarrow as pa

from lakeferry.llm.arrays import group_offsets, group_sums, group_indices, concat_ranges
from lakeferry.llm.probminhash import probability_jaccard, weighted_shingles

# Prevents floating-point error from rejecting a similarity that equals the threshold.
_ROUNDING_TOLERANCE = 1e-9


def link_clusters(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Merge clusters with similar texts and map each replaced root (`node`) to its cluster's minimum root (`root`)."""
    tile = tile.sort_by("root")
    matcher = _SimilarityMatcher(tile["text"].combine_chunks(), shingle_words)
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()
    is_target = tile["target"].to_numpy().copy()
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        is_target[probe] = False
        targets = np.flatnonzero(is_target & (roots != roots[probe]))
        candidates = targets[(bands[targets] == bands[probe]).any(axis=1)]
        if len(candidates):
            roots_to_merge = roots[
                [
                    probe,
                    *matcher.similar(
                        probe, candidates, threshold - _ROUNDING_TOLERANCE
                    ),
                ]
            ]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    changed = initial_roots != roots
    nodes, first_indices = np.unique(initial_roots[changed], return_index=True)
    return pa.table({"node": nodes, "root": roots[changed][first_indices]})


class _SimilarityMatcher:
    def __init__(self, texts: pa.Array, shingle_words: int):
        hashes, self._weights, self._counts = weighted_shingles(texts, shingle_words)
        distinct_hashes, self._shingles = np.unique(hashes, return_inverse=True)
        self._starts, self._totals = group_offsets(self._counts), group_sums(
            self._weights, self._counts
        )
        self._probe_weights = np.zeros(len(distinct_hashes))

    def similar(
        self, probe: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the candidates whose weighted or unweighted similarity to the probe is at least `threshold`.

        The weighted similarity needs a sort, so it is computed only for candidates not pruned by an upper bound.
        """
        probe_slice = slice(self._starts[probe], self._starts[probe + 1])
        entries = concat_ranges(self._starts[candidates], self._counts[candidates])
        self._probe_weights[self._shingles[probe_slice]] = self._weights[probe_slice]
        weights_in_probe = self._probe_weights[self._shingles[entries]]
        self._probe_weights[self._shingles[probe_slice]] = 0

        common = np.flatnonzero(weights_in_probe)
        candidate_indices = group_indices(self._counts[candidates])[common]
        left_weights = weights_in_probe[common]
        right_weights = self._weights[entries[common]]
        left_total = self._totals[probe]
        right_totals = self._totals[candidates]
        right_only = right_totals - np.bincount(
            candidate_indices, right_weights, len(candidates)
        )
        upper_bounds = np.bincount(
            candidate_indices,
            1
            / (
                left_total / left_weights
                + right_only[candidate_indices] / right_weights
            ),
            len(candidates),
        )

        def compute_similarity(index: int) -> float:
            shared = slice(*candidate_indices.searchsorted([index, index + 1]))
            return probability_jaccard(
                left_weights[shared],
                right_weights[shared],
                left_total,
                right_totals[index],
            )

        n_common = np.bincount(candidate_indices, minlength=len(candidates))
        is_similar = n_common >= threshold * (
            self._counts[probe] + self._counts[candidates] - n_common
        )
        for index in np.flatnonzero(~is_similar & (upper_bounds >= threshold)):
            is_similar[index] = compute_similarity(index) >= threshold
        return candidates[is_similar]
