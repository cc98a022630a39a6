"""Executor-side processing of anchors, contexts and spans for `suffix_dedup`.

A context is the text of one run of windows. Windows with the same anchor are shuffled to the same
shard, so a suffix array over that shard's contexts finds all their matches in the corpus. A context
that repeats at regular intervals within a text is shuffled once, with its `step` and `count`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallywood.llm.anchors import AnchorRuns, anchor_runs, max_run_length
from tallywood.llm.arrays import (
    binaries,
    bounded_slices,
    flat_bytes,
    hash_spans,
    isin_sorted,
    lists,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
    is_run_start,
)
from tallywood.llm.previous_factors import (
    to_fixed_width_strings,
    longest_previous_factors,
)
from tallywood.llm.shards import (
    Batches,
    Crowds,
    pack_records,
    build_records,
    unpack_records,
)
from tallywood.llm.tasks import text_chunks

SPANS_TYPE = "array<struct<start: int, end: int>>"

_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("content", "<i8")])
_POSITION_FIELDS = [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4")]
_SPAN_DTYPE = np.dtype([*_POSITION_FIELDS, ("end", "<i4")])

_WINDOWS_PER_BATCH = 300_000


@dataclass(frozen=True)
class SharedAnchorSearch:
    """Finds the anchors that each distinct text shares with another, skipping hot anchors."""

    window: int
    crowds: Crowds
    n_shards: int

    def sightings(self, batches: Batches) -> Batches:
        """Emit each anchor occurrence with the content hash of its text, sharded by anchor."""
        for chunk in text_chunks(batches):
            hashes = chunk["content"].to_numpy()
            for runs in anchor_runs(*flat_bytes(chunk["text"]), self.window):
                is_new = is_run_start(runs.anchor, runs.row)
                runs = runs.take(is_new & (self.crowds.parts_of(runs.anchor) == 1))
                records = build_records(
                    _OCCURRENCE_DTYPE, anchor=runs.anchor, content=hashes[runs.row]
                )
                yield pack_records(records, (runs.anchor >> 32) % self.n_shards)

    def shared(self, _shard: int, batches: Batches) -> Batches:
        """Keep occurrences of anchors found in multiple texts and reshard them by content hash."""
        records = unpack_records(batches, _OCCURRENCE_DTYPE)
        records = records.take(np.argsort(records["anchor"]))
        starts, lengths = find_runs(records["anchor"])
        min_hash, max_hash = (
            op.reduceat(records["content"], starts) for op in (np.minimum, np.maximum)
        )
        records = records.compress(np.repeat(min_hash != max_hash, lengths))
        yield pack_records(records, records["content"] % self.n_shards)

    @staticmethod
    def by_text(_shard: int, batches: Batches) -> Batches:
        """Emit one row per text: its `content` hash and its `shared` anchors in ascending order."""
        records = unpack_records(batches, _OCCURRENCE_DTYPE)
        records = records.take(np.lexsort((records["anchor"], records["content"])))
        records = records.compress(is_run_start(records["anchor"], records["content"]))
        starts, _ = find_runs(records["content"])
        shared_anchors = binaries(records["anchor"], np.append(starts, len(records)))
        yield pa.record_batch(
            {"content": records["content"][starts], "shared": shared_anchors}
        )


@dataclass(frozen=True)
class RepeatSearch:
    """Finds the spans covered by windows that also occur in an earlier document.

    Contexts are routed to non-negative shard ids, and duplicate spans to negative ones.
    """

    window: int
    crowds: Crowds
    n_shards: int
    n_span_shards: int

    @property
    def _width(self) -> int:
        return self.window + max_run_length(self.window) - 1

    @property
    def _context(self) -> np.dtype:
        context_fields = [
            ("anchor", "<u4"),
            ("n_windows", "<i4"),
            ("text", "u1", self._width),
        ]
        return np.dtype(
            [*_POSITION_FIELDS, ("step", "<i4"), ("count", "<i4"), *context_fields]
        )

    def contexts(self, batches: Batches) -> Batches:
        """Extract the contexts of shared or hot anchors, deduplicating within each chunk."""
        for chunk in text_chunks(batches):
            data, offsets = flat_bytes(chunk["text"])
            text_view = sliding_window_view(np.pad(data, (0, self._width)), self._width)
            anchors, anchor_offsets = flat_bytes(chunk["shared"])
            shared_keys = parent_indices(
                np.diff(anchor_offsets) // 4
            ) << 32 | anchors.view("<u4")
            for runs in anchor_runs(data, offsets, self.window):
                hot_mask = self.crowds.parts_of(runs.anchor) > 1
                shared_mask = isin_sorted(
                    runs.row << 32 | runs.anchor.astype(np.uint32), shared_keys
                )
                for is_hot, mask in (True, hot_mask), (False, shared_mask & ~hot_mask):
                    selected_runs = runs.take(mask)
                    for batch in bounded_slices(
                        selected_runs.n_windows, _WINDOWS_PER_BATCH
                    ):
                        contexts = self._cut(
                            chunk, offsets, text_view, selected_runs.take(batch)
                        )
                        yield from self._sent(contexts, is_hot)

    def _cut(
        self, chunk: pa.RecordBatch, offsets, text_view, runs: AnchorRuns
    ) -> np.ndarray:
        in_context = (
            np.arange(self._width) < (runs.n_windows + self.window - 1)[:, None]
        )
        return build_records(
            self._context,
            doc_id=chunk["doc_id"].to_numpy()[runs.row],
            variant=chunk["variant"].to_numpy()[runs.row],
            start=runs.first_byte - offsets[runs.row],
            step=0,
            count=1,
            anchor=runs.anchor,
            n_windows=runs.n_windows,
            text=text_view[runs.first_byte] * in_context,
        )

    def _sent(self, contexts: np.ndarray, is_hot: bool) -> Batches:
        contexts, duplicate_spans = self._without_later_copies(contexts)
        yield from duplicate_spans
        if is_hot:
            contexts, duplicate_spans = self._without_later_copies(
                self._single_windows(contexts)
            )
            yield from duplicate_spans
        yield pack_records(contexts, contexts["anchor"] % self.n_shards)

    def _single_windows(self, contexts: np.ndarray) -> np.ndarray:
        """Give each window its own context and anchor to spread hot anchors across all shards."""
        rows = parent_indices(contexts["n_windows"])
        offsets = concat_ranges(0, contexts["n_windows"])
        text = sliding_window_view(contexts["text"], self.window, axis=1)[rows, offsets]
        windows = contexts.take(rows)
        windows["start"] += offsets
        windows["n_windows"] = 1
        windows["text"] = np.pad(text, [(0, 0), (0, self._width - self.window)])
        lengths = np.full(len(text), self.window)
        windows["anchor"] = hash_spans(
            text.ravel(), np.arange(len(text)) * self.window, lengths
        )
        return windows

    def _without_later_copies(self, contexts: np.ndarray) -> tuple[np.ndarray, Batches]:
        """Deduplicate contexts across documents; return the earliest ones and the spans to remove.

        An exact duplicate of an earlier document's context becomes a span without suffix sorting.
        """
        codes = _factorize_contexts(contexts)
        doc_ids = contexts["doc_id"]
        min_doc_ids = np.full(codes.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[codes]
        duplicates = contexts.compress(is_duplicate)
        deduped = _collapse_periodic_contexts(
            contexts.compress(~is_duplicate), codes[~is_duplicate]
        )
        return deduped, self._spans(duplicates, 0, duplicates["n_windows"])

    def matches(self, shard: int, batches: Batches) -> Batches:
        """Sort one shard's suffixes and emit spans where the previous factor covers a window."""
        if shard < 0:
            yield from batches
            return
        contexts = np.empty(0, self._context)
        for batch in batches:
            combined = np.concatenate(
                [contexts, unpack_records([batch], self._context)]
            )
            contexts, duplicate_spans = self._without_later_copies(combined)
            yield from duplicate_spans
        _, anchor_idx, counts = np.unique(
            contexts["anchor"], return_inverse=True, return_counts=True
        )
        contexts = contexts.compress(counts[anchor_idx] > 1)
        _, unique_idx, codes = np.unique(
            _factorize_contexts(contexts), return_index=True, return_inverse=True
        )
        is_duplicate = self._repeated_windows(contexts.take(unique_idx))[codes]
        rows, boundaries = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        yield from self._spans(
            contexts.take(rows[::2]), boundaries[::2], boundaries[1::2]
        )

    def _repeated_windows(self, contexts: np.ndarray) -> np.ndarray:
        """Return a (context, window) mask of the windows that occur in an earlier document."""
        max_windows = max_run_length(self.window)
        rows = parent_indices(contexts["n_windows"])
        offsets = concat_ranges(0, contexts["n_windows"])
        padded = np.pad(contexts["text"], [(0, 0), (0, max_windows)])
        suffixes = sliding_window_view(padded, self._width, axis=1)[rows, offsets]
        factors = longest_previous_factors(
            suffixes, contexts["doc_id"][rows], self.window
        )
        is_duplicate = np.zeros((len(contexts), max_windows), bool)
        is_duplicate[rows, offsets] = factors >= self.window
        return is_duplicate

    def _spans(self, contexts: np.ndarray, first_window, stop_window) -> Batches:
        spans = build_records(
            _SPAN_DTYPE,
            doc_id=contexts["doc_id"],
            variant=contexts["variant"],
            start=contexts["start"] + first_window,
            end=contexts["start"] + stop_window + self.window - 1,
        )
        for merged in map(
            _merge_spans,
            _expand_periodic_spans(spans, contexts["step"], contexts["count"]),
        ):
            key_hashes = mix64((merged["doc_id"] + merged["variant"]).view(np.uint64))
            yield pack_records(
                merged, -1 - (key_hashes % self.n_span_shards).view(np.int64)
            )

    @staticmethod
    def by_document(_shard: int, batches: Batches) -> Batches:
        """Emit one row per document: doc_id, variant and its merged, sorted `spans`."""
        spans = _merge_spans(unpack_records(batches, _SPAN_DTYPE))
        starts, _ = find_runs(spans["doc_id"], spans["variant"])
        span_structs = pa.StructArray.from_arrays(
            [spans["start"], spans["end"]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": spans["doc_id"][starts],
                "variant": spans["variant"][starts],
                "spans": lists(span_structs, np.append(starts, len(spans))),
            }
        )


def _factorize_contexts(contexts: np.ndarray) -> np.ndarray:
    """Dictionary-encode contexts so that two share a code if and only if they are equal."""
    lengths = contexts["n_windows"].copy().view(np.uint8).reshape(-1, 4)
    strings = to_fixed_width_strings(np.hstack([contexts["text"], lengths]))
    return strings.dictionary_encode().indices.to_numpy()


def _collapse_periodic_contexts(contexts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Run-length encode evenly spaced contexts. Those with the same code must share a doc_id."""
    is_candidate = (np.bincount(codes)[codes] > 2) & (contexts["count"] == 1)
    if not len(idx := np.flatnonzero(is_candidate)):
        return contexts
    idx = idx[
        np.lexsort((contexts["start"][idx], contexts["variant"][idx], codes[idx]))
    ]
    steps = np.diff(contexts["start"][idx], prepend=0)
    run_starts, counts = find_runs(codes[idx], contexts["variant"][idx], steps)
    collapsed = contexts.take(idx[run_starts])
    collapsed["step"], collapsed["count"] = steps[run_starts], counts
    return np.concatenate([contexts.compress(~is_candidate), collapsed])


def _expand_periodic_spans(
    spans: np.ndarray, steps: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Repeat each span `count` times, `step` apart, merging overlapping or adjacent repeats."""
    is_contiguous = steps <= spans["end"] - spans["start"]
    spans["end"] += is_contiguous * steps * (counts - 1)
    counts = np.where(is_contiguous, 1, counts)
    for batch in bounded_slices(counts, _WINDOWS_PER_BATCH):
        span_idx = batch.start + parent_indices(counts[batch])
        expanded = spans.take(span_idx)
        shifts = steps[span_idx] * concat_ranges(0, counts[batch])
        expanded["start"] += shifts
        expanded["end"] += shifts
        yield expanded


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    spans = spans.take(np.lexsort((spans["start"], spans["variant"], spans["doc_id"])))
    doc_offsets = np.cumsum(is_run_start(spans["doc_id"], spans["variant"])) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(0, running_max_end)[:-1]
    )
    merged = spans.take(group_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged
