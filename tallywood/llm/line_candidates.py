"""Find line pairs that share a prefix word and pass the length, positional and parity filters.

The filters produce no false negatives. The parity filter is safe because the Hamming distance
between two bitmaps is at most the size of the symmetric difference of their word sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallywood.llm.arrays import (
    bounded_slices,
    flat_bytes,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
    is_run_start,
)
from tallywood.llm.line_prefixes import (
    ENTRY_DTYPE,
    LINE_FIELDS,
    Jaccard,
    hits_needed,
    prefix_length,
)
from tallywood.llm.shards import Batches, Crowds, pack_records, unpack_records

_LINE = pa.struct(
    [(name, pa.from_numpy_dtype(ENTRY_DTYPE[name])) for name in LINE_FIELDS]
)

FINDINGS_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "line": _LINE,
        "earlier": _LINE,
        "hits_needed": pa.int64(),
        "slack": pa.int64(),
        "entry": pa.binary(),
    }
)
"""Schema of a shard's search results. Each row describes a `line` according to its `kind`:

copy    an earlier line has the same word set, based on a 128-bit digest
hit     it shares a prefix word with `earlier` and passes the parity filter by `slack` bits
guess   the best hit of an entry that exceeded the hit limit
open    its `entry` has not been compared with all potential candidates
rest    its `entry` is a potential candidate for an open entry
"""

_PAIRS_PER_BATCH = 1_000_000
_FIRST_STRIDE = 32
_SIZE_BITS, _TIE_BITS = 20, 12


@dataclass(frozen=True)
class CandidateSearch:
    """Shards entries by word and generates candidate pairs within each shard.

    Entries for skewed words are salted by document and line. A quick search pairs entries within
    each salt bucket and stops at `max_hits` per entry, since one match is enough to remove a line.
    A full search has no hit limit and replicates the remaining probes to every bucket.
    """

    jaccard: Jaccard
    crowds: Crowds
    n_shards: int
    max_hits: int | None

    def sent(self, entries: np.ndarray) -> pa.RecordBatch:
        """Assign entries to shards and pack them for the shuffle."""
        n_salts = self.crowds.parts_of(entries["word"])
        line_key = (entries["doc_id"] + entries["variant"] + entries["line_no"]).view(
            np.uint64
        )
        salt = mix64(line_key).view(np.int64) % n_salts
        if self.max_hits is None:
            n_copies = np.where(
                entries["is_probe"], np.minimum(n_salts, self.n_shards), 1
            )
            salt = concat_ranges(np.where(entries["is_probe"], 0, salt), n_copies)
            entries = entries.take(parent_indices(n_copies))
        return pack_records(entries, (entries["word"] + salt) % self.n_shards)

    def sent_again(self, batches: Batches) -> Batches:
        """Repack each serialized `entry`, setting its probe flag from the `is_probe` column."""
        for batch in batches:
            entries = flat_bytes(batch["entry"])[0].copy().view(ENTRY_DTYPE)
            entries["is_probe"] = batch["is_probe"].to_numpy(False)
            for entry_slice in bounded_slices(
                self.crowds.parts_of(entries["word"]), _PAIRS_PER_BATCH
            ):
                yield self.sent(entries[entry_slice])

    def findings(self, _shard: int, batches: Batches) -> Batches:
        """Search one shard and yield result batches with `FINDINGS_SCHEMA`."""
        entries = unpack_records(batches, ENTRY_DTYPE)
        is_duplicate = _is_duplicate_entry(entries)
        yield _rows("copy", entries.compress(is_duplicate & (entries["position"] == 0)))
        keys = _sort_keys(entries, entries["size"]) | entries["digest_0"] >> (
            64 - _TIE_BITS
        )
        order = np.flatnonzero(~is_duplicate)[np.argsort(keys[~is_duplicate])]
        entries, keys = entries.take(order), keys[order]
        is_open = self.crowds.parts_of(entries["word"]) > 1
        for probe_idx, candidate_idx, slack, min_overlap in self._hits(entries, keys):
            starts, n_hits = find_runs(probe_idx)
            is_truncated = self._are_too_many(n_hits)
            best_hit_idx = starts[is_truncated]
            within_limit = np.repeat(~is_truncated, n_hits)
            is_open[probe_idx[best_hit_idx]] = True
            for kind, selector in ("hit", within_limit), ("guess", best_hit_idx):
                yield _rows(
                    kind,
                    entries.take(probe_idx[selector]),
                    earlier=_to_line_structs(entries.take(candidate_idx[selector])),
                    hits_needed=hits_needed(min_overlap[selector]),
                    slack=slack[selector],
                )
        if self.max_hits is not None:
            is_rest = np.isin(entries["word"], entries["word"][is_open]) & ~is_open
            for kind, selector in ("open", is_open), ("rest", is_rest):
                selected = entries.compress(selector)
                yield _rows(
                    kind,
                    selected,
                    entry=selected.view(f"V{ENTRY_DTYPE.itemsize}").tolist(),
                )

    def _are_too_many(self, n_hits: np.ndarray) -> np.ndarray:
        return n_hits > (np.inf if self.max_hits is None else self.max_hits)

    def _hits(self, entries: np.ndarray, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Scan entries with each probe's word and a compatible size, doubling the stride each pass.

        Yields arrays whose rows are (probe index, candidate index, slack, minimum overlap), with
        each probe's best hit first.
        """
        sizes = entries["size"].astype(np.int64)
        positions = entries["position"]
        max_sizes = self.jaccard.largest_partner(sizes, positions)
        begin = np.searchsorted(
            keys, _sort_keys(entries, self.jaccard.smallest_partner(sizes))
        )
        end = np.searchsorted(
            keys, _sort_keys(entries, max_sizes) | (1 << _TIE_BITS) - 1, "right"
        )
        probes = np.flatnonzero((entries["is_probe"] == 1) & (begin < end))
        parities = entries["parity_0"].copy(), entries["parity_1"].copy()
        max_hamming = (
            sizes * (self.jaccard.union - self.jaccard.shared) // self.jaccard.shared
        )
        n_hits = np.zeros(len(entries), np.int64)
        for probe_slice in bounded_slices((end - begin)[probes], _PAIRS_PER_BATCH):
            active = probes[probe_slice]
            stride = _FIRST_STRIDE
            hit_batches = []
            while len(active):
                widths = np.minimum(end[active] - begin[active], stride)
                probe_idx, candidate_idx = np.repeat(active, widths), concat_ranges(
                    begin[active], widths
                )
                hamming = sum(
                    np.bitwise_count(bits[probe_idx] ^ bits[candidate_idx])
                    for bits in parities
                )
                pair_idx = np.flatnonzero(
                    (hamming <= max_hamming[probe_idx]) & (probe_idx != candidate_idx)
                )
                hit_batches.append(
                    self._passing(
                        entries,
                        probe_idx[pair_idx],
                        candidate_idx[pair_idx],
                        hamming[pair_idx],
                    )
                )
                np.add.at(n_hits, hit_batches[-1][0], 1)
                begin[active] += widths
                should_continue = (begin[active] < end[active]) & ~self._are_too_many(
                    n_hits[active]
                )
                active = active[should_continue]
                stride = 2 * stride
            hits = np.hstack(hit_batches)
            yield hits[:, np.lexsort((-hits[2], hits[0]))]

    def _passing(
        self, entries: np.ndarray, probe_idx, candidate_idx, hamming
    ) -> np.ndarray:
        probes = entries.take(probe_idx)
        candidates = entries.take(candidate_idx)
        probe_size = probes["size"].astype(np.int64)
        candidate_size = candidates["size"]
        min_overlap = self.jaccard.overlap(probe_size, candidate_size)
        slack = probe_size + candidate_size - 2 * min_overlap - hamming
        passes_filters = (
            _comes_before(candidates, probes)
            & (min_overlap <= np.minimum(probe_size, candidate_size))
            & (probes["position"] < prefix_length(probe_size, min_overlap))
            & (candidates["position"] < prefix_length(candidate_size, min_overlap))
            & (slack >= 0)
        )
        return np.stack([probe_idx, candidate_idx, slack, min_overlap])[
            :, passes_filters
        ]


def _sort_keys(entries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build (word, size) sort keys, reserving the low bits for a deterministic tiebreaker."""
    sizes = np.clip(sizes, 0, (1 << _SIZE_BITS) - 1).astype(np.uint64)
    return entries["word"].astype(np.uint64) << 32 | sizes << _TIE_BITS


def _comes_before(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_before = np.zeros(len(left), bool)
    for name in reversed(LINE_FIELDS):
        is_before = np.where(
            left[name] == right[name], is_before, left[name] < right[name]
        )
    return is_before


def _is_duplicate_entry(entries: np.ndarray) -> np.ndarray:
    """Flag entries with the same word and word-set digest as an entry from an earlier line."""
    keys = entries["digest_0"] + mix64(entries["word"].astype(np.uint64))
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    repeated_idx = order[np.repeat(run_lengths > 1, run_lengths)]
    repeated_idx = repeated_idx[
        np.lexsort(
            [
                *(entries[name][repeated_idx] for name in LINE_FIELDS[::-1]),
                keys[repeated_idx],
            ]
        )
    ]
    run_starts = np.maximum.accumulate(
        is_run_start(keys[repeated_idx]) * np.arange(len(repeated_idx))
    )
    first = entries.take(repeated_idx[run_starts])
    current = entries.take(repeated_idx)
    same_digest = (first["digest_0"] == current["digest_0"]) & (
        first["digest_1"] == current["digest_1"]
    )
    is_duplicate = np.zeros(len(entries), bool)
    is_duplicate[repeated_idx] = same_digest & _comes_before(first, current)
    return is_duplicate


def _to_line_structs(entries: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [entries[name] for name in LINE_FIELDS], LINE_FIELDS
    )


def _rows(kind: str, entries: np.ndarray, **columns) -> pa.RecordBatch:
    columns |= {
        "kind": pa.repeat(kind, len(entries)),
        "line": _to_line_structs(entries),
    }
    arrays = [
        columns.get(field.name, pa.nulls(len(entries), field.type))
        for field in FINDINGS_SCHEMA
    ]
    return pa.record_batch(arrays, schema=FINDINGS_SCHEMA)
