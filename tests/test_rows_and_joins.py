"""Test positional row selection, sampling, running totals and skewed joins."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallywood.operators import joins, ranking
from tallywood.operators.rows import (
    head,
    preview,
    select_rows_by_position,
    sample,
    tail,
)
from tests.awkward_tables import NAN
from tests.support import assert_rows, physical_plan, rows

KEYS = sorted({-(2**63), 2**63 - 1, *(n * abs(n) * 37 for n in range(-150, 150))})


@pytest.fixture
def shuffled(frame):
    return frame("`row.id` bigint, x double", [(key, NAN) for key in KEYS]).repartition(
        7
    )


def test_head_and_tail_order_by_key_regardless_of_partitioning(shuffled):
    assert rows(head(shuffled, "row.id", 3)) == [(key, None) for key in KEYS[:3]]
    assert rows(tail(shuffled, "row.id", 30)) == [(key, None) for key in KEYS[-30:]]


def test_preview_of_small_table_has_no_duplicates(frame):
    df = frame("letter string", list("gfedcba"))
    assert rows(preview(df, "letter")) == list(enumerate("abcdefg"))


def test_selects_rows_by_position(shuffled, frame, many_partitions):
    positions = [0, 1, 150, 151, 152, len(KEYS) - 1]
    result_df = select_rows_by_position(
        shuffled, "row.id", [-1, *positions, 0, len(KEYS)]
    )
    assert rows(result_df) == [(i, KEYS[i], None) for i in positions]
    assert rows(
        select_rows_by_position(frame("k string", list("cab")), "k", [1, 5])
    ) == [(1, "b")]


def test_sample_is_deterministic_per_seed(shuffled):
    sampled = rows(sample(shuffled, "row.id", 5, seed=1))
    assert len(set(sampled)) == 5
    assert rows(sample(shuffled.repartition(2), "row.id", 5, seed=1)) == sampled
    assert rows(sample(shuffled, "row.id", 5, seed=2)) != sampled
    assert len(rows(sample(shuffled, "row.id", 1000))) == len(KEYS)


def test_sample_is_uniform(spark):
    df = spark.range(9000)
    sampled = [key for seed in range(4) for (key,) in rows(sample(df, "id", 100, seed))]
    for counts in (
        Counter(key // 3000 for key in sampled),
        Counter(key % 3 for key in sampled),
    ):
        assert all(100 <= counts[bucket] <= 166 for bucket in range(3))


def test_row_index_is_contiguous_across_partitions(shuffled, many_partitions):
    indexed_df = ranking.with_row_index(shuffled, [F.desc("`row.id`")], "position")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert rows(indexed_df.select("position", "`row.id`")) == list(
        enumerate(reversed(KEYS))
    )


def test_running_totals_accumulate_across_partitions_of_skewed_group(
    frame, many_partitions
):
    sizes = {None: 150, "hot": 400, "rare": 1, "small": 20}
    df = frame(
        "g string, i bigint", [(g, i) for g, n in sizes.items() for i in range(n)]
    )
    expected = [
        (g, *entry)
        for g, n in sizes.items()
        for entry in enumerate(accumulate(range(n)))
    ]
    assert_rows(ranking.running_totals(df, ["g"], ["i"], {"total": "i"}), expected)


def test_lookup_join_broadcasts_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    for text_length, strategy in ((10, "BroadcastHashJoin"), (5000, "SortMergeJoin")):
        df = spark.range(3).selectExpr(
            "id", f"map(1, struct(repeat('x', {text_length}))) AS m"
        )
        assert strategy in physical_plan(
            joins.lookup_join(spark.range(9), joins.measure_table(df), ["id"])
        )


def test_salted_join_spreads_hot_keys_across_partitions(
    spark, frame, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 500)
    keys = [(7, None, i)[i % 3] for i in range(3000)]
    facts_df = frame("id int, k bigint", enumerate(keys)).repartition(16, "id")
    names = {7: "hot", None: "none", 5: "five"}
    lookup_df = frame("k int, name string", names.items()).hint("merge")
    joined_df = joins.salted_join(facts_df, lookup_df, ["k"], equals="<=>")
    actual = rows(joined_df.selectExpr("*", "spark_partition_id()"))
    assert_rows(
        [row[:3] for row in actual], [(i, k, names.get(k)) for i, k in enumerate(keys)]
    )
    for hot_key in (7, None):
        assert (
            len({partition_id for _, k, _, partition_id in actual if k == hot_key}) > 2
        )
