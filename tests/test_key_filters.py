"""Test that per-file Bloom filters have no false negatives and few false positives."""

import pytest

from tallywood.streaming import key_filters as filtering
from tallywood.streaming.key_filters import build_bloom_filters, might_contain
from tests.support import assert_rows


def apply_bloom_filters(probes, stored):
    return probes.join(build_bloom_filters(stored), "file", "left").filter(
        might_contain("words", "key")
    )


@pytest.mark.parametrize(
    "key",
    ["(id - 500) * 9000000000", "concat('é', id)", "date_from_unix_date(int(id))"],
)
def test_no_false_negatives_across_file_sizes(spark, key):
    stored = spark.range(1, 1000).selectExpr(
        "string(floor(log2(id))) AS file", f"{key} AS key"
    )
    assert apply_bloom_filters(stored, stored).count() == 999


def test_false_positive_rate_is_low(spark):
    keys = spark.range(210_000).selectExpr("string(id % 10) AS file", "id AS key")
    assert (
        apply_bloom_filters(
            keys.filter("key >= 10000"), keys.filter("key < 10000")
        ).count()
        <= 20
    )


def test_file_over_key_limit_matches_every_key(frame, monkeypatch):
    monkeypatch.setattr(filtering, "MAX_FILTERED_KEYS", 2)
    schema = "file string, key int"
    stored = frame(
        schema, [("small", 1), ("small", 2), ("large", 1), ("large", 2), ("large", 3)]
    )
    probes = frame(schema, [("small", 2), ("small", 9), ("large", 9)])
    assert_rows(
        apply_bloom_filters(probes, stored).drop("words"), [("small", 2), ("large", 9)]
    )
