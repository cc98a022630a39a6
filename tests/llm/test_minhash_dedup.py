import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywood.llm import minhash_dedup, queries, rare_shingles
from tallywood.llm.prob_minhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    similarity_bound,
)
from tests.llm.samples import (
    mutate_text,
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_prose,
    reference_connected_components,
)


def shingles(text, n_words=5):
    words = (text or "").lower().encode().split()
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return Counter(tuple(words[start : start + n_words]) for start in starts)


def similarity(left, right):
    """Compute the probability Jaccard similarity directly from its definition."""
    weight_pairs = Counter(
        (left[key], right[key]) for key in left.keys() | right.keys()
    )
    return sum(
        n / sum(m * max(u / x, v / y) for (u, v), m in weight_pairs.items())
        for (x, y), n in weight_pairs.items()
        if x and y
    )


def reference_minhash_dedup(rows):
    doc_shingles = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(doc_shingles, 2)
        if not left.keys().isdisjoint(right.keys())
        and similarity(left, right) >= 0.8 - 1e-9
    ]
    roots = reference_connected_components(
        [doc_id for doc_id, _ in doc_shingles], edges
    )
    return [
        (doc_id, roots.get(doc_id), doc_id == roots.get(doc_id)) for doc_id, _ in rows
    ]


def near_duplicate_rows():
    """Build near-threshold clusters, an edit chain, exact duplicates and reweighted texts."""
    rng = random.Random(12)
    texts = [random_prose(rng, 50)] * 20 + ["Short one", "short  ONE", "short two"]
    for n_words, n_copies in (40, 10), (150, 80), (600, 20):
        original = random_prose(rng, n_words)
        texts += [
            mutate_text(rng, original, rng.randint(0, n_words // 20))
            for _ in range(n_copies)
        ]
    for _ in range(20):
        texts.append(mutate_text(rng, texts[-1], 10))
    repeated_phrase = random_prose(rng, 10)
    prefix = random_prose(rng, 100)
    texts += [" ".join([prefix, *[repeated_phrase] * n]) for n in (2, 3, 30, 33, 200)]
    return edge_case_rows() + list(
        zip(rng.sample(range(100, 10_000), len(texts)), texts)
    )


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=12))
@settings(deadline=None)
def test_probability_jaccard_matches_reference_and_respects_upper_bound(weights):
    left, right = np.array([(1, 1), *weights], float).T
    shared_mask = (left > 0) & (right > 0)
    shared_probs = (left / left.sum())[shared_mask], (right / right.sum())[shared_mask]
    exact = similarity(Counter(dict(enumerate(left))), Counter(dict(enumerate(right))))
    assert probability_jaccard(*shared_probs) == pytest.approx(exact)
    assert (
        similarity_bound(shared_probs[0].sum(), shared_probs[1].sum()) >= exact - 1e-12
    )


def test_signatures_estimate_similarity_and_are_batch_independent():
    rng = random.Random(13)
    long_text = random_prose(rng, 3000)
    texts = [
        "a b",
        "a a a a b",
        "a b b c",
        "",
        long_text,
        mutate_text(rng, long_text, 900),
        long_text + " a" * 2000,
    ]
    signatures = compute_signatures(Shingles.of(pa.array(texts), 1), 4096)
    for i, j in combinations(range(len(texts)), 2):
        exact = similarity(shingles(texts[i], 1), shingles(texts[j], 1))
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(exact, abs=0.03)
    assert (
        compute_signatures(Shingles.of(pa.array(texts[5:6]), 1), 4096) == signatures[5]
    ).all()


def test_duplicate_classes_match_all_pairs_reference(spark):
    rows = near_duplicate_rows()
    actual = minhash_dedup.near_duplicate_classes(
        make_documents_df(spark, rows)
    ).collect()
    assert to_multiset(actual) == to_multiset(reference_minhash_dedup(rows))


def test_groups_spanning_many_blocks_preserve_matches(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", 4)
    monkeypatch.setattr(minhash_dedup, "LINKS_WORTH_A_SWEEP", 10)
    rows = near_duplicate_rows()
    actual = minhash_dedup.near_duplicate_classes(
        make_documents_df(spark, rows)
    ).collect()
    assert to_multiset(actual) == to_multiset(reference_minhash_dedup(rows))


def test_splitting_buckets_by_rare_shingles_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(rare_shingles, "MAX_CLASSES_PER_BUCKET", 1)
    monkeypatch.setattr(minhash_dedup, "MATES_PER_SWEEP", 0)
    rows = near_duplicate_rows()
    actual = minhash_dedup.near_duplicate_classes(
        make_documents_df(spark, rows)
    ).collect()
    assert to_multiset(actual) == to_multiset(reference_minhash_dedup(rows))


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(26)
    original_tile_links = minhash_dedup._tile_links
    compared_counts = []

    def spy_tile_links(tiles, rule):
        compared_counts.append(tiles.count())
        return original_tile_links(tiles, rule)

    monkeypatch.setattr(minhash_dedup, "_tile_links", spy_tile_links)
    template = random_prose(rng, 150)
    pages = [
        (n, f"{template} p{n} {random_prose(rng, rng.choice([25, 40]))}")
        for n in range(3000)
    ]
    near_duplicates = [(5000 + n, f"{text} more") for n, text in pages[::100]]
    classes_df = minhash_dedup.near_duplicate_classes(
        make_documents_df(spark, pages + near_duplicates)
    )
    assert to_multiset(classes_df.filter("NOT kept").collect()) == to_multiset(
        (n, n - 5000, False) for n, _ in near_duplicates
    )
    assert sum(compared_counts) < len(pages) / 20


def test_dedup_keeps_one_row_per_class_and_preserves_columns(spark):
    text = "a b c d e f g h i"
    expected_rows = [
        (1, text),
        (3, text[:13] + " x"),
        (4, None),
        (5, ""),
        (None, text),
        (None, text),
    ]
    docs_df = make_documents_df(
        spark, [(2, text[:15]), (1, text), (4, None), *expected_rows]
    )
    deduped_df = minhash_dedup.remove_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.collect()) == to_multiset(
        make_documents_df(spark, expected_rows).collect()
    )


def test_dedup_keeps_only_first_remaining_fragment_of_near_duplicates(spark):
    text = random_prose(random.Random(30), 100)
    original_df = make_documents_df(
        spark, [(n, f"{text} own{n}") for n in (1, 2, 3)] + [(4, "other")]
    )
    trimmed_df = make_documents_df(
        spark, [(2, "own2"), (3, "own3"), (4, "other"), (5, "new"), (6, "new")]
    )
    deduped_df = minhash_dedup.remove_near_duplicates(trimmed_df, uncut=original_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 4, 5]


def test_empty_input_returns_no_classes(spark):
    assert (
        minhash_dedup.near_duplicate_classes(make_documents_df(spark, [])).collect()
        == []
    )


def test_query_reports_every_document(spark, sample_dir, sample_rows):
    actual = queries.document_classes(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(reference_minhash_dedup(sample_rows))
