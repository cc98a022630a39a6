import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywood.llm import queries, suffix_dedup
from tallywood.llm.anchors import anchor_runs
from tallywood.llm.arrays import flat_bytes
from tallywood.llm.previous_factors import longest_previous_factors
from tallywood.llm.repeat_search import RepeatSearch
from tallywood.llm.shards import Crowds
from tests.llm.samples import (
    mutate_text,
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_prose,
)


def reference_suffix_dedup(rows, width=50):
    """Yield (doc_id, n_bytes, spans, kept) per row using an index of all sliding windows."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(text) - width + 1):
            first_doc_by_window.setdefault(text[pos : pos + width], doc_id)
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - width + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[pos : pos + width]] < doc_id:
                duplicate_mask[pos : pos + width] = True
        duplicate_runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(text)), duplicate_mask.item)
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), [
            (run[0], run[-1] + 1) for run in duplicate_runs
        ], retained_bytes


def repetitive_rows():
    rng = random.Random(9)
    passage = random_prose(rng, 70)
    original = random_prose(rng, 200)
    texts = [mutate_text(rng, original, rng.randint(0, 12)) for _ in range(25)]
    texts += [
        random_prose(rng, 9) + passage[: rng.randint(20, 300)] + random_prose(rng, 9)
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("ab", [20, 1], k=300)) for _ in range(15)]
    texts += [
        "a" * 49,
        "a" * 50,
        "-=" * 30,
        random_prose(rng, 20) * 3,
        "é" * 40,
        "©" + "é" * 25 + "è",
    ]
    for period in (
        "=",
        "-+",
        "abcdefg",
        random_prose(rng, 8),
        "z" * 60 + random_prose(rng, 15),
    ):
        texts += [
            period * (2000 // len(period)),
            (period * 60)[:55],
            f"<{period * 40}>",
        ]
    text_to_split = random_prose(rng, 30)
    texts += [text_to_split[:40], text_to_split[40:80], text_to_split[:80]]
    return edge_case_rows() + list(
        zip(rng.sample(range(100, 10_000), len(texts)), texts)
    )


@given(st.text("abc", max_size=60).map(str.encode), st.integers(1, 7))
@settings(deadline=None)
def test_previous_factors_equal_longest_common_prefix_with_lower_ranks(
    text, rank_width
):
    suffixes = [text[pos:] for pos in range(len(text))]
    suffix_matrix = np.array(suffixes, "S61").view(np.uint8).reshape(-1, 61)
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes[:n_before]
            ),
            default=0,
        )
        for suffix, n_before in zip(
            suffixes, np.arange(len(text)) // rank_width * rank_width
        )
    ]
    assert (
        longest_previous_factors(
            suffix_matrix, np.arange(len(text)) // rank_width
        ).tolist()
        == expected
    )


def test_every_window_has_one_content_defined_anchor():
    rng = random.Random(10)
    long_text = random_prose(rng, 15_000)
    texts = [
        "",
        long_text,
        "short",
        mutate_text(rng, long_text, 300),
        "x" * 200,
        long_text[:50],
    ]
    data, offsets = flat_bytes(pa.array(texts))
    anchor_by_window, window_starts = {}, []
    for runs in anchor_runs(data, offsets, 50):
        for _, run_start, n_windows, anchor in zip(*runs):
            for pos in range(run_start, run_start + n_windows):
                assert (
                    anchor_by_window.setdefault(data[pos : pos + 50].tobytes(), anchor)
                    == anchor
                )
                window_starts.append(pos)
    assert window_starts == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - 49)
    ]


def test_spans_match_reference(spark):
    rows = repetitive_rows()
    actual = suffix_dedup.find_repeated_passages(
        make_documents_df(spark, rows)
    ).collect()
    assert to_multiset(actual) == to_multiset(reference_suffix_dedup(rows))


@pytest.mark.parametrize("width", [12, 50])
def test_spans_match_reference_with_skewed_anchors_and_many_shards(
    spark, small_crowds, monkeypatch, width
):
    for name in "ANCHORS_PER_SHARD", "SUFFIXES_PER_SHARD", "SPANS_PER_SHARD":
        monkeypatch.setattr(suffix_dedup, name, 20_000)
    rows = repetitive_rows()
    actual = suffix_dedup.find_repeated_passages(
        make_documents_df(spark, rows), width
    ).collect()
    assert to_multiset(actual) == to_multiset(reference_suffix_dedup(rows, width))


REPEATING_PATTERNS = ["=", "-+", "abcdefg"]


def test_long_periodic_runs_are_removed_exactly(spark):
    n_bytes = 14 * 1_200_000
    rows = [(n, period * 60, 1) for n, period in enumerate(REPEATING_PATTERNS)]
    rows += [
        (10 + n, period, n_bytes // len(period))
        for n, period in enumerate(REPEATING_PATTERNS)
    ]
    patterns_df = spark.createDataFrame(rows, "doc_id long, period string, n int")
    docs_df = patterns_df.selectExpr(
        "doc_id", "concat(doc_id, repeat(period, n), '.', doc_id) AS text"
    )
    actual_df = (
        suffix_dedup.find_repeated_passages(docs_df)
        .filter("doc_id >= 10")
        .select("spans", "kept")
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        [
            ([(1, n_bytes + 3)], b"110"),
            ([(1, n_bytes + 4)], b"11"),
            ([(1, n_bytes + 3)], b"112"),
        ]
    )


@pytest.mark.parametrize("period", REPEATING_PATTERNS)
def test_periodic_run_shuffles_small_fraction_of_input_bytes(period):
    texts = pa.array([period * (4_000_000 // len(period))])
    empty = np.empty(0, np.int64)
    anchors = np.concatenate(
        [runs.anchor for runs in anchor_runs(*flat_bytes(texts), 50)]
    )
    shared_anchors = np.unique(anchors.astype("<u4")).tobytes()
    input_batch = pa.record_batch(
        {"doc_id": [1], "variant": [0], "text": texts, "shared": [shared_anchors]}
    )
    output_batches = RepeatSearch(50, Crowds(empty, empty), 4, 4).contexts(
        [input_batch]
    )
    assert 0 < sum(batch.nbytes for batch in output_batches) < 200_000


def test_passage_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = "x" * 50
    rows = [
        (1, f"é{shared}é"),
        (2, f"a©{shared}èb"),
        (3, f" {shared}\n"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, shared)])
    deduped_df = suffix_dedup.remove_repeated_passages(docs_df)
    expected_df = make_documents_df(
        spark, [rows[0], (2, "ab"), (4, None), (5, ""), (None, shared)]
    )
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.collect()) == to_multiset(expected_df.collect())


def test_empty_input_returns_no_passages(spark):
    assert (
        suffix_dedup.find_repeated_passages(make_documents_df(spark, [])).collect()
        == []
    )


def test_query_digests_match_reference(spark, sample_dir, sample_rows):
    assert to_multiset(
        queries.passage_dedup_digests(spark, sample_dir).collect()
    ) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_suffix_dedup(
            sample_rows
        )
    )
