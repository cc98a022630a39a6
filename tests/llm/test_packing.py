import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywood.llm import queries
from tallywood.llm.best_fit import best_fit_decreasing
from tallywood.llm.packing import pack, assemble_sequences
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_prose,
)


def reference_fill_sizes(lengths, capacity):
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [size for size in fill_sizes if size + length <= capacity]
        if candidates:
            fill_sizes[fill_sizes.index(max(candidates))] += length
        else:
            fill_sizes.append(length)
    return sorted(fill_sizes)


def contiguous_fill_sizes(placements):
    """Assert (sequence_id, offset, length) placements are contiguous; return sorted fill sizes."""
    fill_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    assert list(fill_sizes) == list(range(len(fill_sizes)))
    return sorted(fill_sizes.values())


def split_into_chunks(ids, capacity):
    return [
        (start, ids[start : start + capacity]) for start in range(0, len(ids), capacity)
    ]


@given(st.integers(1, 33), st.lists(st.integers(0, 40), max_size=80))
@settings(deadline=None, max_examples=300)
def test_packing_plan_matches_sequential_best_fit(capacity, draws):
    lengths = np.array(
        sorted((1 + draw % capacity for draw in draws), reverse=True), np.int64
    )
    plan = best_fit_decreasing(Counter(lengths.tolist()), capacity)
    placements = zip(*plan.place(np.arange(len(lengths)), lengths), lengths)
    assert contiguous_fill_sizes(placements) == reference_fill_sizes(lengths, capacity)


def test_packing_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(4)
    counts = {length: rng.randrange(10**9) for length in range(1, 2049)}
    assert len(best_fit_decreasing(counts, 2048).first_rank) < 50_000


def test_edge_case_rows_are_chunked_at_capacity_and_packed(
    spark, word_vocabulary, word_ids, many_partitions
):
    rng = random.Random(5)
    rows = edge_case_rows() + [
        (100 + n, random_prose(rng, rng.randint(0, 60))) for n in range(200)
    ]
    packed_df = pack(
        make_documents_df(spark, rows), word_vocabulary, end_id=1, capacity=100
    )
    actual = packed_df.collect()

    encoded = [(doc_id, [*word_ids(text), 1]) for doc_id, text in rows]
    assert to_multiset(
        (row.doc_id, row.start, row.length, row.doc_tokens, row.ids) for row in actual
    ) == to_multiset(
        (doc_id, start, len(chunk), len(ids), chunk)
        for doc_id, ids in encoded
        for start, chunk in split_into_chunks(ids, 100)
    )
    fill_sizes = contiguous_fill_sizes(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fill_sizes == reference_fill_sizes([row.length for row in actual], 100)


def test_packing_is_independent_of_partitioning(spark, word_vocabulary):
    rows = [(n % 40, "tie " * (n % 7)) for n in range(60)]
    single_partition_df = pack(make_documents_df(spark, rows, 1), word_vocabulary, 1, 8)
    multi_partition_df = pack(
        make_documents_df(spark, rows[::-1], 3), word_vocabulary, 1, 8
    )
    assert to_multiset(single_partition_df.collect()) == to_multiset(
        multi_partition_df.collect()
    )


def test_sequences_are_padded_unless_length_is_a_power_of_two(frame):
    chunks_df = frame(
        "sequence_id long, offset long, doc_id long, ids array<int>",
        [(0, 3, None, [4, 5]), (0, 0, 7, [1, 2, 3]), (1, 0, 8, [1, 2, 3, 4])],
    )
    assert to_multiset(
        assemble_sequences(chunks_df, pad_id=0, capacity=8).collect()
    ) == to_multiset(
        [
            (0, 5, [7, None], [0, 3], [1, 2, 3, 4, 5, 0, 0, 0]),
            (1, 4, [8], [0], [1, 2, 3, 4]),
        ]
    )


def test_empty_input_returns_no_chunks(spark, word_vocabulary):
    assert pack(make_documents_df(spark, []), word_vocabulary, 1).collect() == []


def test_query_reports_every_chunk(spark, sample_dir, sample_rows, word_ids):
    actual = queries.packed_piece_digests(spark, sample_dir).collect()
    assert to_multiset(
        (row.doc_id, row.start, row.ids_crc32) for row in actual
    ) == to_multiset(
        (doc_id, start, zlib.crc32(np.array(chunk, "<u4")))
        for doc_id, text in sample_rows
        for start, chunk in split_into_chunks([*word_ids(text), 1], 2048)
    )
    fill_sizes = contiguous_fill_sizes(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert max(fill_sizes) <= 2048
    assert sum(fill_sizes) / (2048 * len(fill_sizes)) > 0.98
