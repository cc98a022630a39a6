"""Prefix filtering for lines represented as word sets sorted by ascending frequency.

Under any global word ordering, two sets that share `overlap` words have their first common word
within the first `size - overlap + 1` words of each. Sorting the rarest words first makes these
short prefixes highly selective.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tallywood.llm.arrays import (
    list_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
    is_run_start,
)
from tallywood.llm.key_arrays import hashed
from tallywood.llm.shards import (
    PACKET_SCHEMA,
    Batches,
    pack_records,
    build_records,
    unpack_records,
)
from tallywood.llm.tasks import text_chunks
from tallywood.llm.words import dictionary_encode_words, hash_words

LINE_FIELDS = ["doc_id", "variant", "line_no"]

ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("digest_0", "<u8"),
        ("digest_1", "<u8"),
        ("parity_0", "<u8"),
        ("parity_1", "<u8"),
        ("variant", "<i4"),
        ("line_no", "<i4"),
        ("word", "<u4"),
        ("size", "<i4"),
        ("position", "<i4"),
        ("is_probe", "<i4"),
    ]
)
"""Record layout for one prefix word. The 128-bit digest identifies the line's full word set, and each
word in the set flips one of the 128 parity bits. Hash collisions on `word` only add candidates."""

# Require one additional shared prefix word for every this many words of required overlap.
OVERLAP_PER_HIT = 64

_LINES_PER_BATCH = 1 << 16
_COUNTER_BITS, _STRIPE_BITS = 22, 15
_COUNT_DTYPE = np.dtype([("counter", "<u2"), ("n", "<i8")])


@dataclass(frozen=True)
class Jaccard:
    """A Jaccard similarity threshold and its derived bounds, in exact integer arithmetic."""

    shared: int
    union: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        """Convert a float threshold to the nearest fraction with a bounded denominator."""
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def overlap(self, size, other_size):
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        return -(-self.shared * (size + other_size) // (self.shared + self.union))

    def smallest_partner(self, size):
        """Return the minimum size of a similar set, which is also the minimum overlap with one."""
        return -(-self.shared * size // self.union)

    def largest_partner(self, size, position):
        """Return an upper bound on candidate sizes for which `position` is within the prefix."""
        max_overlap = np.minimum(
            size, (size - position) * OVERLAP_PER_HIT // (OVERLAP_PER_HIT - 1)
        )
        return max_overlap * (self.shared + self.union) // self.shared - size


def hits_needed(overlap):
    """Return how many prefix words must match. A single match is weak evidence for long lines."""
    return 1 + overlap // OVERLAP_PER_HIT


def prefix_length(size, overlap):
    """Return the prefix length guaranteed to contain the first `hits_needed` shared words."""
    return size - overlap + hits_needed(overlap)


def frequency_levels(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Estimate corpus word frequencies by hashing words into about four million counters.

    Returns a log-scaled byte per counter (six levels per doubling) and the total word count.
    Hash collisions overestimate frequencies. This can slow the search but never loses a match,
    since any consistent word ordering is valid, and it keeps the table size fixed.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for chunk in text_chunks(batches):
            np.add.at(counts, _counter_indices(hash_words(chunk["text"])[0]), 1)
        nonzero_idx = np.flatnonzero(counts)
        stripe, counter = np.divmod(nonzero_idx, 1 << _STRIPE_BITS)
        yield pack_records(
            build_records(_COUNT_DTYPE, counter=counter, n=counts[nonzero_idx]), stripe
        )

    def aggregate_stripe(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _STRIPE_BITS, np.int64)
        for batch in batches:
            partial_counts = unpack_records([batch], _COUNT_DTYPE)
            np.add.at(counts, partial_counts["counter"], partial_counts["n"].copy())
        levels = np.minimum(6 * np.log2(1 + counts), 255).astype(np.uint8).tobytes()
        yield pa.record_batch(
            {"stripe": [key[0].as_py()], "levels": [levels], "n": [counts.sum()]}
        )

    by_stripe = (
        texts.select("text").mapInArrow(count_partition, PACKET_SCHEMA).groupBy("shard")
    )
    stripes = by_stripe.applyInArrow(
        aggregate_stripe, "stripe bigint, levels binary, n bigint"
    ).collect()
    table = np.zeros(1 << _COUNTER_BITS, np.uint8).reshape(-1, 1 << _STRIPE_BITS)
    for stripe, levels, _ in stripes:
        table[stripe] = np.frombuffer(levels, np.uint8)
    return table.ravel(), sum(stripe.n for stripe in stripes)


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & ((1 << _COUNTER_BITS) - 1)


def prefix_entries(
    chunk: pa.RecordBatch, levels: np.ndarray, jaccard: Jaccard
) -> Iterator[np.ndarray]:
    """Yield `ENTRY_DTYPE` arrays with one record per prefix word of each line in `chunk`."""
    doc_lines = pc.split_pattern(chunk["text"], "\n")
    lines = doc_lines.flatten()
    n_lines = np.diff(list_offsets(doc_lines))
    doc_idx = parent_indices(n_lines)
    line_numbers = concat_ranges(0, n_lines)
    for batch_start in range(0, len(lines), _LINES_PER_BATCH):
        words, offsets = dictionary_encode_words(
            lines[batch_start : batch_start + _LINES_PER_BATCH]
        )
        rarity_keys = _rarity_keys(words.dictionary, levels)
        word_line_idx, codes = _sort_words_by_rarity(
            words.indices.to_numpy(), offsets, rarity_keys
        )
        starts, sizes = find_runs(word_line_idx)
        hash_low, hash_high = _fingerprints(words.dictionary).take(codes, axis=0).T
        bit_masks = np.uint64(1) << (hash_low >> 58)
        parity_half = hash_low >> 57 & 1
        prefix_lengths = prefix_length(sizes, jaccard.smallest_partner(sizes))
        set_idx = parent_indices(prefix_lengths)
        positions = concat_ranges(0, prefix_lengths)
        line_idx = (batch_start + word_line_idx[starts])[set_idx]
        yield build_records(
            ENTRY_DTYPE,
            doc_id=chunk["doc_id"].to_numpy()[doc_idx[line_idx]],
            variant=chunk["variant"].to_numpy()[doc_idx[line_idx]],
            line_no=line_numbers[line_idx],
            digest_0=np.add.reduceat(hash_low, starts)[set_idx],
            digest_1=np.add.reduceat(hash_high, starts)[set_idx],
            parity_0=np.bitwise_xor.reduceat(bit_masks * parity_half, starts)[set_idx],
            parity_1=np.bitwise_xor.reduceat(bit_masks * (parity_half ^ 1), starts)[
                set_idx
            ],
            word=mix64(rarity_keys[codes[starts[set_idx] + positions]]),
            size=sizes[set_idx],
            position=positions,
            is_probe=1,
        )


def _rarity_keys(words: pa.Array, levels: np.ndarray) -> np.ndarray:
    """Return global sort keys that order words by frequency level, then by hash."""
    hashes = hashed(words)
    return levels[_counter_indices(hashes)].astype(np.uint64) << 56 | hashes >> 8


def _fingerprints(words: pa.Array) -> np.ndarray:
    digests = b"".join(map(xxh3_128_digest, words.to_numpy(zero_copy_only=False)))
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _sort_words_by_rarity(
    codes: np.ndarray, offsets: np.ndarray, rarity_keys: np.ndarray
) -> tuple:
    """Return line indices and dictionary codes for each line's distinct words, rarest first."""
    order = np.argsort(rarity_keys)
    ranks = np.empty(len(rarity_keys), np.int64)
    ranks[order] = np.arange(len(order))
    keys = parent_indices(np.diff(offsets)) << 32 | ranks[codes]
    keys.sort()
    keys = keys[is_run_start(keys)]
    return keys >> 32, order[keys & 0xFFFFFFFF]
