import random
from fractions import Fraction

import numpy as np
import pytest

from tallywood.llm import line_dedup, line_prefixes, queries
from tallywood.llm.key_arrays import hashed
from tallywood.llm.shards import Crowds
from tests.llm.samples import (
    mutate_text,
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_prose,
)


def reference_line_dedup(rows, threshold=0.8):
    """Yield (doc_id, n_lines, removed, text) per row using all-pairs Jaccard similarity of lines."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    word_sets = [
        [set(line.lower().encode().split()) for line in lines] for _, lines in doc_lines
    ]
    indexed_lines = [
        ((doc_id, line_no), words)
        for (doc_id, _), doc_word_sets in zip(doc_lines, word_sets)
        for line_no, words in enumerate(doc_word_sets)
        if doc_id is not None and words
    ]

    def has_earlier_match(pos, words):
        overlaps = (
            (len(words & other), len(other))
            for other_pos, other in indexed_lines
            if other_pos < pos
        )
        return any(
            n * denominator >= numerator * (len(words) + size - n)
            for n, size in overlaps
        )

    for (doc_id, lines), doc_word_sets in zip(doc_lines, word_sets):
        numbered = enumerate(doc_word_sets if doc_id is not None else [])
        removed = [
            line_no
            for line_no, words in numbered
            if has_earlier_match((doc_id, line_no), words)
        ]
        deduped_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        yield doc_id, len(lines), removed, "\n".join(deduped_lines)


def near_threshold_rows():
    """Return rows of near-duplicate lines of varying length, with many pairs near any threshold."""
    rng = random.Random(11)
    lines = ["Accept all cookies", "accept  ALL cookies\r", ""] * 25
    for n_words in (1, 2, 4, 5, 9, 10, 20, 45, 90, 400, 1500):
        original = random_prose(rng, n_words)
        lines += [
            mutate_text(rng, original, rng.randint(0, 2 + n_words // 3))
            for _ in range(40)
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    return edge_case_rows() + list(
        zip(rng.sample(range(100, 10_000), len(texts)), texts)
    )


def test_removed_lines_match_reference(spark):
    rows = near_threshold_rows()
    actual = line_dedup.find_repeated_lines(make_documents_df(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(reference_line_dedup(rows))


@pytest.mark.parametrize("threshold", [0.65, 0.8, 1])
def test_matches_reference_with_hot_keys_and_many_shards(
    spark, small_crowds, monkeypatch, threshold
):
    monkeypatch.setattr(line_dedup, "ENTRIES_PER_SHARD", 2000)
    rows = near_threshold_rows()
    actual = line_dedup.find_repeated_lines(
        make_documents_df(spark, rows), threshold
    ).collect()
    assert to_multiset(actual) == to_multiset(reference_line_dedup(rows, threshold))


@pytest.mark.parametrize("n_parts", [1, 9])
def test_subsets_at_threshold_match_when_half_the_words_are_hot_keys(
    spark, monkeypatch, n_parts
):
    monkeypatch.setattr(line_dedup, "ENTRIES_PER_SHARD", 200)
    monkeypatch.setattr(
        Crowds, "parts_of", lambda _, words: np.where(words % 2, n_parts, 1)
    )
    rows = []
    for size in (5, 10, 80, 85, 160, 800):
        for n_shared in (size * 4 // 5, size * 4 // 5 - 1):
            for step in (1, -1):
                words = [f"w{len(rows)}x{n}" for n in range(size)]
                lines = [" ".join(words), " ".join(words[:n_shared])]
                rows.append((len(rows), "\n".join(lines[::step])))
    actual = sorted(
        line_dedup.find_repeated_lines(make_documents_df(spark, rows)).collect()
    )
    assert [row.removed for row in actual] == [[1], [1], [], []] * 6


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        line_prefixes, "hashed", lambda words: hashed(words) >> 58 << 58
    )
    rows = [
        *near_threshold_rows(),
        (20_001, "Order 13319205"),
        (20_002, "Order 11202172"),
    ]
    actual = line_dedup.find_repeated_lines(make_documents_df(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(reference_line_dedup(rows))


def test_preserves_lines_differing_by_number_in_long_text(spark):
    orders = "\n".join(f"Order {number}" for number in range(150_000))
    rows = [(1, "Order 13319205"), (2, "Order 11202172"), (3, f"{orders}\n7 order")]
    actual = sorted(
        line_dedup.find_repeated_lines(make_documents_df(spark, rows)).collect()
    )
    assert [row.removed for row in actual] == [[], [], [150_000]]


def test_drops_emptied_documents_and_preserves_other_columns(spark):
    rows = [
        (1, "a b\nc"),
        (2, "d\nB A\n\ne"),
        (3, "c\n\nc"),
        (4, None),
        (5, ""),
        (None, "c"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = line_dedup.remove_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_df = make_documents_df(spark, [rows[0], (2, "d\n\ne"), *rows[3:]])
    assert to_multiset(deduped_df.collect()) == to_multiset(expected_df.collect())


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert line_dedup.find_repeated_lines(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        line_dedup.find_repeated_lines(make_documents_df(spark, []), 0)


def test_query_reports_every_document(spark, sample_dir, sample_rows):
    actual = queries.line_dedup_report(spark, sample_dir).drop("n_removed").collect()
    assert to_multiset(actual) == to_multiset(reference_line_dedup(sample_rows))
