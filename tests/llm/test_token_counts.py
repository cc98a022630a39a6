import random

import pytest
from pyspark.errors import PythonException

from tallywood.llm.count_tree import CountTree
from tallywood.llm.token_counts import EDITS_TYPE, apply_edits, index_tokens, with_edits
from tallywood.storage import checkpoint
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_prose,
)

EDIT_LOG_SCHEMA = "doc_id long, start long, end long, text string"


def random_edits(rng, text):
    """Generate disjoint edits biased toward whitespace, where adjacent tokens also change."""
    space_offsets = [
        pos + rng.randint(0, 1) for pos, char in enumerate(text) if char == " "
    ]
    bounds = sorted(
        {
            *rng.choices(
                [0, len(text), len(text) // 2, *space_offsets], k=rng.randint(0, 12)
            )
        }
    )
    insertions = [
        "",
        " ",
        "  ",
        "\n",
        "'s",
        "x",
        "\xa0",
        random_prose(rng, 3),
        random_prose(rng, 200),
    ]
    return [
        (
            start,
            rng.choice([start, min(start + 1, limit), limit]),
            rng.choice(insertions),
        )
        for start, limit in zip(bounds, [*bounds[1:], len(text)])
    ]


def test_counts_tokens_in_edge_case_rows(spark, byte_vocabulary, byte_ids):
    rows = edge_case_rows()
    indexed_df = index_tokens(make_documents_df(spark, rows), byte_vocabulary).select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(indexed_df.collect()) == to_multiset(
        (doc_id, len(byte_ids(text))) for doc_id, text in rows
    )


@pytest.mark.parametrize("kind", ["byte", "word"])
def test_counts_stay_exact_across_edit_batches(request, spark, frame, kind):
    vocabulary, encode = (
        request.getfixturevalue(f"{kind}_{suffix}") for suffix in ("vocabulary", "ids")
    )
    rng = random.Random(6)
    texts = dict(
        enumerate(
            EDGE_CASE_TEXTS[1:]
            + [random_prose(rng, rng.randint(1, 300)) for _ in range(150)]
        )
    )
    indexed_df = index_tokens(make_documents_df(spark, list(texts.items())), vocabulary)
    for _ in range(4):
        edit_log = [
            (doc_id, *edit)
            for doc_id, text in texts.items()
            for edit in random_edits(rng, text)
        ]
        for doc_id, start, end, inserted in reversed(edit_log):
            texts[doc_id] = texts[doc_id][:start] + inserted + texts[doc_id][end:]
        indexed_df = checkpoint(
            apply_edits(
                with_edits(indexed_df, frame(EDIT_LOG_SCHEMA, edit_log)), vocabulary
            )
        )
        actual = indexed_df.collect()
        assert {row.doc_id: row.text for row in actual} == texts
        for row in actual:
            assert row.n_tokens == len(encode(row.text))
            leaf_sums = CountTree.from_bytes(row.tree).leaves.sum(axis=0)
            assert leaf_sums.tolist() == [len(row.text), row.n_tokens]


def test_only_text_near_an_edit_is_retokenized(spark, frame, byte_vocabulary, byte_ids):
    text = random_prose(random.Random(7), 200_000)
    indexed_df = index_tokens(
        make_documents_df(spark, [(1, text), (2, text)]), byte_vocabulary
    )
    edit_log_df = frame(EDIT_LOG_SCHEMA, [(1, 50_000, 50_010, "[MASK]")])
    edited, unchanged = sorted(
        apply_edits(with_edits(indexed_df, edit_log_df), byte_vocabulary).collect()
    )
    assert 0 < edited.n_chars_encoded < 400
    assert edited.n_tokens == len(byte_ids(text[:50_000] + "[MASK]" + text[50_010:]))
    assert (unchanged.n_chars_encoded, unchanged.n_tokens) == (
        0,
        edited.n_tokens_before,
    )


def test_handles_null_out_of_range_and_overlapping_edits(
    spark, frame, byte_vocabulary, byte_ids
):
    cases = [
        (None, "abc def"),
        ([None, (None, 3, "x")], "abc def"),
        ([(-5, 1, None), (99, 200, "!")], "bc def!"),
        ([(3, None, "x"), (3, 1, "x")], "abcxx def"),
        ([(2, 6, "Y"), (1, 4, "X")], "aXYf"),
        ([(0, 7, "")], ""),
    ]
    rows = [(doc_id, "abc def") for doc_id in range(len(cases))] * 2
    edits_df = frame(
        f"doc_id long, edits {EDITS_TYPE}", list(enumerate(edits for edits, _ in cases))
    )
    indexed_df = index_tokens(make_documents_df(spark, rows), byte_vocabulary).join(
        edits_df, "doc_id"
    )
    actual = (
        apply_edits(indexed_df, byte_vocabulary)
        .select("doc_id", "text", "n_tokens")
        .collect()
    )
    expected = [
        (doc_id, text, len(byte_ids(text))) for doc_id, (_, text) in enumerate(cases)
    ]
    assert to_multiset(actual) == to_multiset(expected * 2)


def test_skewed_edit_log_is_compacted_without_changing_result(
    spark, frame, byte_vocabulary
):
    rng = random.Random(23)
    text = "abc def ghi jkl mno pqr"
    starts = [None, -2, 1, 9, 17]
    insertions = [*[None, ""] * 100, "x", "xa", "y"]
    edits = [
        (
            start,
            rng.choice([None, (start or 0) + rng.randint(-1, 3)]),
            rng.choice(insertions),
        )
        for start in rng.choices(starts, k=3000)
    ]
    indexed_df = index_tokens(make_documents_df(spark, [(1, text)]), byte_vocabulary)
    merged_df = with_edits(
        indexed_df, frame(EDIT_LOG_SCHEMA, [(1, *edit) for edit in edits])
    )
    unmerged_df = indexed_df.join(
        frame(f"doc_id long, edits {EDITS_TYPE}", [(1, edits)]), "doc_id"
    )
    assert len(merged_df.first().edits) < 100
    actual, expected = (
        apply_edits(df, byte_vocabulary).first() for df in (merged_df, unmerged_df)
    )
    assert (actual.text, actual.n_tokens) == (expected.text, expected.n_tokens)


def test_handles_empty_input_and_rejects_stale_index(spark, frame, byte_vocabulary):
    empty_df = with_edits(
        index_tokens(make_documents_df(spark, []), byte_vocabulary),
        frame(EDIT_LOG_SCHEMA, []),
    )
    assert apply_edits(empty_df, byte_vocabulary).collect() == []
    stale_df = index_tokens(
        make_documents_df(spark, [(1, "a b")]), byte_vocabulary
    ).replace("a b", "a b c")
    with pytest.raises(PythonException, match="index it again"):
        apply_edits(
            with_edits(stale_df, frame(EDIT_LOG_SCHEMA, [])), byte_vocabulary
        ).collect()
