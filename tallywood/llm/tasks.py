"""Spark task utilities for operators: bounded batches, per-worker caching and scratch tables."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallywood.llm.arrays import bounded_slices
from tallywood.storage import Scratch

CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 1 << 14

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_chunks(
    batches: Iterable[pa.RecordBatch],
    max_rows: int = CHUNK_ROWS,
    max_bytes: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `max_bytes` of `text`, or a single oversized row."""
    max_bytes = max_bytes or CHUNK_BYTES
    for batch in batches:
        weights = np.maximum(pc.binary_length(batch["text"]), max_bytes // max_rows)
        for row_slice in bounded_slices(weights, max_bytes):
            yield batch[row_slice]
            release_memory()


def release_memory() -> None:
    """Release freed buffers to the OS. Arrow would otherwise retain several times what it uses."""
    pa.default_memory_pool().release_unused()


class WorkerSingleton:
    """An object that is lazily built once per Python worker and reused across tasks.

    The arguments are broadcast, so they must be plain data of a bounded size, such as a vocabulary.
    The object is only a cache: a new worker rebuilds it and must produce the same results.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, building it on first use."""
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch storage for the intermediate tables of a multi-step operator.

    Each step's shuffle files are deleted as soon as its table is written, rather than at the next
    JVM garbage collection, so only one step's shuffle data is on disk at a time.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
