"""Shuffle billions of small fixed-size records without creating a Spark row per record.

Each map task packs its records for a shard into one binary value, Spark groups the values by
shard, and a reduce task unpacks them. The shard count scales with the data so that each shard fits
in memory. Hot keys that would skew a shard are detected up front so that operators can split them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywood.frames import aggregate
from tallywood.llm.arrays import flat_bytes, isin_sorted, find_runs
from tallywood.llm.tasks import text_chunks

PACKET_SCHEMA = "shard int, records binary"

MAX_RECORDS_PER_KEY = 2000
MAX_HOT_KEYS = 250_000

_HOT_KEY_SAMPLE_HITS = 40
_MAX_SHARD_SPLIT_FACTOR = 16
_SHARDS_PER_TASK = 4

Batches = Iterator[pa.RecordBatch]


def shard_count(spark: SparkSession, n_records: int, per_shard: int) -> int:
    """Return the shard count for `per_shard` records each, raised if partitions would be idle."""
    min_shards = n_records / per_shard
    return math.ceil(
        max(
            1,
            min_shards,
            min(_n_partitions(spark), _MAX_SHARD_SPLIT_FACTOR * min_shards),
        )
    )


def _n_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_records(record_type: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from equal-length columns."""
    records = np.empty(len(next(iter(fields.values()))), record_type)
    for name in record_type.names:
        records[name] = fields[name]
    return records


def pack_records(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `PACKET_SCHEMA` row per shard, byte-transposed to compress better."""
    order = np.argsort(shard_ids)
    starts, lengths = find_runs(shard_ids[order])
    byte_matrix = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    payloads = [
        byte_matrix[start : start + n].T.tobytes() for start, n in zip(starts, lengths)
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(
    batches: Iterable[pa.RecordBatch], record_type: np.dtype
) -> np.ndarray:
    """Unpack `PACKET_SCHEMA` rows into a single structured array."""
    byte_matrices = [np.empty((0, record_type.itemsize), np.uint8)]
    for batch in batches:
        data, offsets = flat_bytes(batch["records"])
        payloads = np.split(data, offsets[1:-1])
        byte_matrices += [
            payload.reshape(record_type.itemsize, -1).T for payload in payloads
        ]
    records = np.empty(sum(map(len, byte_matrices)), record_type)
    np.concatenate(
        byte_matrices, out=records.view(np.uint8).reshape(-1, record_type.itemsize)
    )
    return records


def apply_per_shard(
    df: DataFrame, n_shards: int, func: Callable[[int, Batches], Batches], schema: str
) -> DataFrame:
    """Call `func` with each shard's id and its `PACKET_SCHEMA` rows.

    Shards are assigned to tasks round-robin. Hash partitioning would double some tasks' load.
    """

    def apply_to_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return func(key[0].as_py(), batches)

    n_tasks = max(
        min(n_shards, _n_partitions(df.sparkSession)), n_shards // _SHARDS_PER_TASK
    )
    return (
        df.repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(apply_to_group, schema)
    )


class Crowds(NamedTuple):
    """Hot keys (over `MAX_RECORDS_PER_KEY` records) in ascending order, and their split counts."""

    keys: np.ndarray
    n_parts: np.ndarray

    @classmethod
    def find(
        cls, texts: DataFrame, extract_keys: Callable[[pa.RecordBatch], Iterable]
    ) -> "Crowds":
        """Estimate hot keys from a sample of `texts`; `extract_keys` yields a chunk's key arrays.

        Like range partition bounds, the estimate only affects how work is distributed, never the
        results.
        """

        def count_keys(batches: Batches) -> Batches:
            for chunk in text_chunks(batches):
                for keys in extract_keys(chunk):
                    unique_keys, counts = np.unique(
                        keys.astype(np.int64), return_counts=True
                    )
                    yield pa.record_batch({"key": unique_keys, "n": counts})

        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / MAX_RECORDS_PER_KEY)
        key_counts = texts.sample(fraction, seed=0).mapInArrow(
            count_keys, "key bigint, n bigint"
        )
        n_parts_expr = f"ceil(sum(n) / {fraction * MAX_RECORDS_PER_KEY}D) AS n_parts"
        hot_keys = aggregate(key_counts, ["key"], n_parts_expr).filter("n_parts > 1")
        top_keys = (
            hot_keys.orderBy(F.desc("n_parts"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
            .sort_by("key")
        )
        return cls(top_keys["key"].to_numpy(), top_keys["n_parts"].to_numpy())

    def parts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the split count for each of `keys`, or 1 for a key that isn't hot."""
        keys = keys.astype(np.int64)
        n_parts = np.ones(len(keys), np.int64)
        is_hot = isin_sorted(keys, self.keys)
        n_parts[is_hot] = self.n_parts[np.searchsorted(self.keys, keys[is_hot])]
        return n_parts
