"""Verify near-duplicate candidate pairs within a size-bounded batch of documents.

Only the connected components are needed, so pairs that are already connected are skipped. A batch
of near duplicates therefore takes about one comparison per document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallywood.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    is_run_start,
)
from tallywood.llm.prob_minhash import Shingles, probability_jaccard, similarity_bound

# Floating-point error can push a similarity that equals the threshold slightly below it.
_TOLERANCE = 1e-9
_INITIAL_ATTEMPTS = 2


class _ShingleDistributions:
    """Normalized shingle weights per text, with shingles dictionary-encoded for dense lookups."""

    def __init__(self, shingles: Shingles):
        encoded = pa.array(shingles.hashes).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._starts = shingles.offsets[:-1]
        self._lengths = np.diff(shingles.offsets)
        totals = np.add.reduceat(shingles.weights, self._starts)
        self._shares = shingles.weights / np.repeat(totals, self._lengths)
        self._table = np.zeros(len(encoded.dictionary))

    def common_shares(
        self, row: int, candidates: np.ndarray, min_similarity: float
    ) -> Iterator[tuple]:
        """Yield (candidate, row weights, candidate weights) over each pair's common shingles.

        Candidates whose similarity upper bound is below `min_similarity` are skipped.
        """
        row_slice = slice(self._starts[row], self._starts[row] + self._lengths[row])
        shingle_idx = concat_ranges(self._starts[candidates], self._lengths[candidates])
        self._table[self._codes[row_slice]] = self._shares[row_slice]
        row_weights = self._table[self._codes[shingle_idx]]
        self._table[self._codes[row_slice]] = 0
        candidate_weights = self._shares[shingle_idx] * (row_weights > 0)
        offsets = lengths_to_offsets(self._lengths[candidates])
        totals = (
            np.add.reduceat(weights, offsets[:-1])
            for weights in (row_weights, candidate_weights)
        )
        for i in np.flatnonzero(similarity_bound(*totals) >= min_similarity):
            common_idx = offsets[i] + np.flatnonzero(
                row_weights[offsets[i] : offsets[i + 1]]
            )
            yield candidates[i], row_weights[common_idx], candidate_weights[common_idx]


def _earlier_candidates(buckets: pa.ListArray) -> Iterator[np.ndarray]:
    """For each row, yield preceding rows that share a bucket, by descending shared bucket count."""
    keys = buckets.flatten().to_numpy()
    offsets = list_offsets(buckets)
    order = np.argsort(keys, kind="stable")
    members = parent_indices(np.diff(offsets))[order]
    positions = np.argsort(order)
    run_starts = np.maximum.accumulate(
        is_run_start(keys[order]) * np.arange(len(keys))
    )[positions]
    for start, end in zip(offsets, offsets[1:]):
        preceding_idx = concat_ranges(
            run_starts[start:end], positions[start:end] - run_starts[start:end]
        )
        n_shared = np.bincount(members[preceding_idx])
        candidates = np.flatnonzero(n_shared)
        yield candidates[np.argsort(-n_shared[candidates])]


def find_verified_edges(
    batch: pa.RecordBatch,
    shingle_words: int,
    threshold: float,
    max_candidates: int | None = None,
) -> pa.RecordBatch:
    """Return (`node`, `parent`) edges between the classes of similar rows that share a bucket.

    `batch` must have class_id, buckets and text columns. If it also has a `side` column, rows on
    the same side are not compared. Each row is checked against its top `max_candidates` candidates
    (all by default).
    """
    distributions = _ShingleDistributions(Shingles.of(batch["text"], shingle_words))
    class_ids = batch["class_id"].to_numpy().copy()
    min_similarity = threshold - _TOLERANCE
    sides = (
        batch["side"].to_numpy()
        if "side" in batch.schema.names
        else np.arange(len(batch))
    )
    edges = []
    for row, candidates in enumerate(_earlier_candidates(batch["buckets"])):
        candidates = candidates[sides[candidates] != sides[row]][:max_candidates]
        n_attempts = _INITIAL_ATTEMPTS
        while len(candidates := candidates[class_ids[candidates] != class_ids[row]]):
            for candidate, *weights in distributions.common_shares(
                row, candidates[:n_attempts], min_similarity
            ):
                if (
                    class_ids[candidate] != class_ids[row]
                    and probability_jaccard(*weights) >= min_similarity
                ):
                    parent, node = sorted(class_ids[[row, candidate]])
                    class_ids[class_ids == node] = parent
                    edges.append((node, parent))
            candidates = candidates[n_attempts:]
            n_attempts = 16 * n_attempts
    nodes, parents = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "parent": parents})
