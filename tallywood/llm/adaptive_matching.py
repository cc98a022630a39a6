"""Adaptive prediction by partial matching (PPM), learned from scratch while encoding each text.

This requires no training corpus and no shuffle. It measures how compressible a text is:
boilerplate and repetition cost far fewer bits than prose in any language, and random strings far
more. Escapes, exclusions and updates follow `partial_matching`.

The trie is processed level by level rather than byte by byte. A stable sort of a level's visits by
node places each visit after its predecessors, which give the node's counts at that point. Visits
whose byte is unseen at that node escape to the next lower order.

Null text is treated as empty, and empty text encodes only the end marker. Every row is scored
independently, even if its id is null or duplicated. Very long texts are scored in full, using about
thirty times their size in memory. Other columns are ignored, and empty input gives an empty result.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywood.llm.arrays import (
    bounded_slices,
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tallywood.llm.documents import select_texts
from tallywood.llm.partial_matching import N_SYMBOLS
from tallywood.llm.shards import Batches
from tallywood.llm.tasks import text_chunks
from tallywood.llm.token_stream import MAX_ORDER, grams

# Number of visits processed per step, sized so that their arrays fit in the CPU cache.
VISITS_PER_STEP = 1 << 15


def adaptive_scores(
    docs: DataFrame, order: int = 5, restart_bytes: int = 1 << 20
) -> DataFrame:
    """Return `doc_id`, stream length `n_bytes`, log10 probability `score` and `bits_per_byte`.

    Contexts have up to `order` bytes. Counts are reset after every `restart_bytes` of a text, as
    in a compressor that has reached its memory limit.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}")
    if restart_bytes < 1:
        raise ValueError(f"restart_bytes must be positive, not {restart_bytes}")

    def score_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            streams = grams(chunk["text"], order)
            n_bytes = np.diff(list_offsets(streams))
            costs = _stream_costs(streams, order, restart_bytes)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, "score": -costs}
            )

    scores_df = select_texts(docs).mapInArrow(
        score_batches, "doc_id bigint, n_bytes bigint, score double"
    )
    return scores_df.selectExpr("*", "-score / log10(2) / n_bytes AS bits_per_byte")


class _Visits(NamedTuple):
    """Trie node visits, indexed in stream order and grouped by trie and key.

    Attributes:
        grouped: Visit indices, ordered by group.
        first: For each visit, the start offset of its group in `grouped`.
        n_earlier: For each visit, the number of earlier visits in its group.
    """

    grouped: np.ndarray
    first: np.ndarray
    n_earlier: np.ndarray

    @classmethod
    def by(cls, trie_ids: np.ndarray, keys: np.ndarray) -> "_Visits":
        """Group visits by trie and key. `trie_ids` must be sorted in ascending order."""
        grouped = np.argsort(keys, kind="stable")
        starts, lengths = find_runs(keys[grouped], trie_ids[grouped])
        first, n_earlier = np.empty((2, len(keys)), np.int64)
        first[grouped], n_earlier[grouped] = np.repeat(starts, lengths), concat_ranges(
            0, lengths
        )
        return cls(grouped, first, n_earlier)

    def n_earlier_among(self, mask: np.ndarray) -> np.ndarray:
        """For each visit, count the earlier visits in its group where `mask` is true."""
        prefix_counts = lengths_to_offsets(mask[self.grouped])
        return prefix_counts[self.first + self.n_earlier] - prefix_counts[self.first]


def _stream_costs(streams: pa.ListArray, order: int, restart_bytes: int) -> np.ndarray:
    """Return the negative log10 probability of each n-gram stream."""
    ngrams = streams.flatten().to_numpy()
    offsets = list_offsets(streams)
    n_tries = -(-np.diff(offsets) // restart_bytes)
    restarts = np.repeat(offsets[:-1], n_tries) + restart_bytes * concat_ranges(
        0, n_tries
    )
    bounds = np.append(restarts, offsets[-1])
    sizes = np.diff(bounds)
    costs_by_trie = [
        _trie_costs(
            ngrams[bounds[batch.start] : bounds[batch.stop]], sizes[batch], order
        )
        for batch in bounded_slices(sizes, VISITS_PER_STEP)
    ]
    return np.add.reduceat(
        np.concatenate(costs_by_trie), lengths_to_offsets(n_tries)[:-1]
    )


def _trie_costs(ngrams: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """Return the cost of each consecutive n-gram segment, encoded with its own trie."""
    trie_ids = parent_indices(sizes)
    costs = np.zeros(len(sizes))
    escaped = None
    for level in range(order, -1, -1):
        contexts = ngrams & (1 << 8 * level) - 1
        by_ngram = _Visits.by(trie_ids, ngrams)
        by_context = _Visits.by(trie_ids, contexts)
        is_new = by_ngram.n_earlier == 0
        n_symbols = by_context.n_earlier_among(is_new)
        weight = by_context.n_earlier + n_symbols
        if escaped is not None:
            weight -= _excluded_counts(escaped, by_ngram)
        # The first visit to a context has zero weight and count, so it escapes at zero cost.
        inverse_probs = np.maximum(weight, 1) / np.maximum(
            np.where(is_new, n_symbols, by_ngram.n_earlier), 1
        )
        costs += np.bincount(trie_ids, np.log10(inverse_probs))
        trie_ids = trie_ids[is_new]
        ngrams = ngrams[is_new] >> 8
        escaped = _Visits.by(trie_ids, contexts[is_new])
    return costs + np.bincount(trie_ids, np.log10(N_SYMBOLS - escaped.n_earlier))


def _excluded_counts(escaped: _Visits, by_ngram: _Visits) -> np.ndarray:
    """For each visit, sum the current counts of the bytes seen in the context it escaped from.

    Each of those bytes was added by an earlier escape from that context, so there are under 256.
    """
    n_visits = len(by_ngram.grouped)
    sorted_keys = by_ngram.first[by_ngram.grouped] * n_visits + by_ngram.grouped
    totals = np.empty(n_visits, np.int64)
    for batch in bounded_slices(escaped.n_earlier, VISITS_PER_STEP):
        n_bytes = escaped.n_earlier[batch]
        group_starts = by_ngram.first[
            escaped.grouped[concat_ranges(escaped.first[batch], n_bytes)]
        ]
        visit_indices = batch.start + parent_indices(n_bytes)
        counts = (
            np.searchsorted(sorted_keys, group_starts * n_visits + visit_indices)
            - group_starts
        )
        totals[batch] = np.diff(lengths_to_offsets(counts)[lengths_to_offsets(n_bytes)])
    return totals
