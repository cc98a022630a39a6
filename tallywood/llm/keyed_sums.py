"""Count keys across a corpus and sum per-key values for each document.

A key is a word or a byte n-gram. The key-value table grows with the corpus, so it is never
broadcast, and exploding to one Spark row per occurrence would be many times the corpus size.
Instead, documents are hash-partitioned into blocks. Each block requests its distinct keys once, as
one list per shard of the table, and receives matching lists of values. Even a hot key therefore
contributes only one entry per block.
"""

from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallywood.frames import aggregate, only_row, union_all
from tallywood.llm.arrays import list_offsets, lists, find_runs
from tallywood.llm.documents import select_texts
from tallywood.llm.key_arrays import (
    count_distinct_keys,
    distinct,
    hashed,
    build_value_lookup,
)
from tallywood.llm.shards import Batches
from tallywood.llm.tasks import text_chunks, workspace
from tallywood.storage import Scratch, stage_as_parquet

BLOCK_BYTES = 16 << 20
MAX_HELD_COUNTS = 2_000_000


class ScoringSpec(NamedTuple):
    """The executor-side scoring logic of a model.

    `keys_of` extracts at least one key per text. `totals_of` takes the flattened key values and
    each text's offset into them, and returns the columns in `schema`.
    """

    key_type: pa.DataType
    keys_of: Callable[[pa.Array], pa.ListArray]
    totals_of: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]
    schema: str


class Model(Protocol):
    """Interface for models that score a text from per-key values."""

    @property
    def tally(self) -> ScoringSpec:
        """The scoring spec that is serialized and sent to executors."""

    def with_values(self, keys: DataFrame, scratch: Scratch) -> DataFrame:
        """Add a double `value` column to a materialized table that is unique on `key`."""


def key_counts(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], pa.ListArray],
    key_type: pa.DataType,
) -> DataFrame:
    """Return each `key` and its count `n`, using map-side aggregation in bounded memory."""

    def merge_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_key = pa.Table.from_batches(buffer).group_by("key", use_threads=False)
        return (
            by_key.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches(1 << 16)
        )

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for chunk in _small_chunks(batches):
            buffer.append(
                pa.record_batch(
                    [*count_distinct_keys(extract_keys(chunk["text"]).flatten())],
                    ["key", "n"],
                )
            )
            if sum(map(len, buffer)) >= MAX_HELD_COUNTS:
                buffer = merge_counts(buffer)
                if 2 * sum(map(len, buffer)) >= MAX_HELD_COUNTS:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from merge_counts(buffer)

    schema = f"key {_sql_type(key_type)}, n bigint"
    partial_counts = (
        select_texts(docs).select("text").mapInArrow(count_partition, schema)
    )
    return aggregate(partial_counts, ["key"], "sum(n) AS n")


def scores(docs: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score every row of `docs`, materializing doc_id and each model's `ScoringSpec` columns."""
    texts, specs = select_texts(docs), [model.tally for model in models]
    (n_bytes,) = only_row(texts, "coalesce(sum(64 + octet_length(text)), 0)")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = 1 + max(
        n_bytes // BLOCK_BYTES, min(parallelism - 1, 8 * n_bytes // BLOCK_BYTES)
    )
    texts = texts.selectExpr(
        f"int(pmod(xxhash64(doc_id, text), {n_blocks})) AS block", "*"
    )

    def score_block(block_values: pa.RecordBatch, text_batches: Batches) -> Batches:
        lookups = [
            build_value_lookup(
                block_values[f"keys_{n}"].flatten(),
                block_values[f"values_{n}"].flatten(),
            )
            for n in range(len(specs))
        ]
        for chunk in _small_chunks(text_batches):
            columns = {"doc_id": chunk["doc_id"]}
            for spec, lookup in zip(specs, lookups):
                keys = spec.keys_of(chunk["text"])
                columns |= spec.totals_of(lookup(keys.flatten()), list_offsets(keys))
            yield pa.record_batch(columns)

    with workspace(docs.sparkSession) as scratch:
        value_dfs = [
            _lookup_block_values(texts, n_blocks, model, scratch).toDF(
                "block", f"keys_{n}", f"values_{n}"
            )
            for n, model in enumerate(models)
        ]
        schema = ", ".join(["doc_id bigint", *(spec.schema for spec in specs)])
        return stage_as_parquet(
            _apply_per_cogroup(
                "block", n_blocks, union_all(value_dfs), texts, score_block, schema
            )
        )


def _lookup_block_values(
    texts: DataFrame, n_shards: int, model: Model, scratch: Scratch
) -> DataFrame:
    """Materialize the distinct `keys` and their `values`, with one row per `block` and shard."""
    extract_keys = model.tally.keys_of
    key_type = _sql_type(model.tally.key_type)

    def build_requests(block: pa.Scalar, batches: Batches) -> pa.RecordBatch:
        keys = distinct(
            extract_keys(chunk["text"]).flatten() for chunk in _small_chunks(batches)
        )
        shards = (hashed(keys) % n_shards).astype(np.int32)
        order = np.argsort(shards, kind="stable")
        starts, _ = find_runs(shards[order])
        keys_by_shard = lists(keys.take(order), np.append(starts, len(keys)))
        blocks = pa.repeat(block, len(starts))
        return pa.record_batch(
            {"block": blocks, "shard": shards[order[starts]], "keys": keys_by_shard}
        )

    def deduplicate_keys(shard: pa.Scalar, request_batches: Batches) -> pa.RecordBatch:
        keys = distinct(batch["keys"].flatten() for batch in request_batches)
        return pa.record_batch({"shard": pa.repeat(shard, len(keys)), "key": keys})

    def resolve_requests(
        shard_values: pa.RecordBatch, request_batches: Batches
    ) -> Batches:
        lookup = build_value_lookup(shard_values["key"], shard_values["value"])
        for batch in request_batches:
            values = lists(lookup(batch["keys"].flatten()), list_offsets(batch["keys"]))
            yield batch.select(["block", "keys"]).append_column("values", values)

    keys_ddl = f"keys array<{key_type}>"
    requests = scratch.table(
        _apply_per_group(
            "block", n_shards, texts, build_requests, f"shard int, {keys_ddl}"
        )
    )
    unique_keys = scratch.table(
        _apply_per_group(
            "shard", n_shards, requests, deduplicate_keys, f"key {key_type}"
        )
    )
    key_values = model.with_values(unique_keys, scratch)
    schema = f"block int, {keys_ddl}, values array<double>"
    responses = scratch.table(
        _apply_per_cogroup(
            "shard", n_shards, key_values, requests, resolve_requests, schema
        )
    )
    scratch.release(requests, unique_keys)
    return responses


def _apply_per_group(
    group_col: str, n_groups: int, df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Put each group in its own partition and call `func` with the group's ID and batches."""

    def process_partition(batches: Batches) -> Batches:
        for first_batch in batches:
            yield func(first_batch[group_col][0], chain([first_batch], batches))

    return df.repartitionById(n_groups, group_col).mapInArrow(
        process_partition, f"{group_col} int, {schema}"
    )


def _apply_per_cogroup(
    group_col: str,
    n_groups: int,
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Call `func` per group, with `buffered_df` rows in memory and `streamed_df` as an iterator."""
    buffered_columns = buffered_df.columns

    def process_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            n_buffered = batch["is_held"].true_count
            buffer.append(batch[:n_buffered].select(buffered_columns))
            if n_buffered < len(batch):
                yield from func(
                    pa.concat_batches(buffer), chain([batch[n_buffered:]], batches)
                )

    combined_df = union_all(
        [buffered_df.selectExpr("*", "true AS is_held"), streamed_df]
    )
    array_columns = [
        name for name, dtype in combined_df.dtypes if dtype.startswith("array")
    ]
    # Spark takes quadratic time to transfer consecutive null arrays to Python.
    combined_df = combined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )
    sorted_df = combined_df.repartitionById(n_groups, group_col).sortWithinPartitions(
        F.desc("is_held")
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _small_chunks(batches: Batches) -> Batches:
    """Split batches into small chunks, since keys can be many times larger than their texts."""
    return text_chunks(batches, max_bytes=BLOCK_BYTES // 8)


def _sql_type(key_type: pa.DataType) -> str:
    return from_arrow_type(key_type).simpleString()
