import hashlib
import random
import re

import pytest

from tallywood.llm import queries
from tallywood.llm.fill_in_middle import InfillingConfig, restore, round_trip, transform
from tests.llm.samples import to_multiset, make_documents_df, edge_case_rows
from tests.support import physical_plan

RULES = [
    InfillingConfig(),
    InfillingConfig(
        seed=3,
        percent=60,
        spm_percent=20,
        unit="character",
        sentinels=("«a", "§", "[end]"),
    ),
]


def reference_infill(doc_id, text, config=InfillingConfig()):
    """Compute the expected (doc_id, n, form, prefix_chars, middle_chars, output) by slicing."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if config.unit == "line" else text
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    *split_hashes, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if (
        doc_id is None
        or not text
        or has_sentinel
        or sample_hash % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    segments = ["".join(part) for part in (units[:low], units[low:high], units[high:])]
    tagged = dict(zip("pms", map(str.__add__, config.sentinels, segments)))
    form = "spm" if form_hash % 100 < config.spm_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(segments[0]),
        len(segments[1]),
        "".join(map(tagged.get, form)),
    )


def sentinel_rows():
    """Return edge-case rows plus texts with many line breaks and full or partial sentinels."""
    rng = random.Random(21)
    parts = ["\n"] * 4 + [
        "\r\n",
        "a",
        "é",
        "\U0001f9a9",
        "<",
        "P>",
        "<S",
        ">",
        "<M>",
        "[end",
        "«",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    return edge_case_rows() + list(enumerate(texts, 100))


@pytest.mark.parametrize("rule", RULES)
def test_transform_matches_reference_and_round_trips(spark, rule):
    rows = sentinel_rows()
    transformed_df = transform(make_documents_df(spark, rows), rule)
    assert to_multiset(transformed_df.collect()) == to_multiset(
        reference_infill(*row, rule) for row in rows
    )
    assert to_multiset(restore(transformed_df, rule).collect()) == to_multiset(
        (i, text or "") for i, text in rows
    )


def test_long_text_is_not_truncated(spark):
    rows = [(1, "a line of some length é\n" * 400_000), (2, "short\n")]
    actual = round_trip(make_documents_df(spark, rows, 1)).collect()
    assert to_multiset(actual) == to_multiset(
        (*reference_infill(*row), row[1]) for row in rows
    )


def test_restore_returns_null_for_malformed_outputs(frame):
    # These outputs are intentionally malformed.
    malformed = [
        ("<P>a<S>b", "psm"),
        ("<P>a<S>b<M>", "spm"),
        ("x<P><S><M>", "psm"),
        ("", "spm"),
    ]
    unknown = [(None, "plain"), ("a", None), ("a", "other")]
    rows = [
        (i, *row)
        for i, row in enumerate([("<S>c<P>a<M>b", "spm"), *malformed, *unknown])
    ]
    restored_df = restore(
        frame("doc_id long, output string, form string", rows).coalesce(1)
    )
    assert [row.text for row in sorted(restored_df.collect())] == ["abc", *[None] * 7]


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("||", "b", "c"), ("ab", "bc", "d")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)


def test_handles_empty_table_and_does_not_shuffle(spark):
    assert round_trip(make_documents_df(spark, [])).collect() == []
    assert "Exchange" not in physical_plan(
        transform(make_documents_df(spark, [(1, "a")]))
    )


def test_query_reports_digests(spark, sample_dir, sample_rows):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [(*reference_infill(doc_id, text), text) for doc_id, text in sample_rows]
    assert to_multiset(
        queries.infilling_digests(spark, sample_dir).collect()
    ) == to_multiset(
        (*metadata, digest(output), digest(text))
        for *metadata, output, text in expected
    )
