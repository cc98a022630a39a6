"""Fixtures for vocabularies, reference tokenizers and simulated large-cluster conditions."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from tokenizers import Tokenizer

from tallywood.llm import shards
from tallywood.llm.tokenizing import Vocabulary, vocabulary_path
from tallywood.operators import joins


def _reference_encoder(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def word_vocabulary():
    return Vocabulary.load(vocabulary_path("word_bpe_49k.json"))


@pytest.fixture(scope="session")
def byte_vocabulary():
    return Vocabulary.load(vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def word_ids():
    return _reference_encoder("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_ids():
    return _reference_encoder("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return the (doc_id, text) rows of the smallest generated corpus, sorted by doc_id."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def small_crowds(monkeypatch):
    """Lower the hot-key threshold to simulate a large corpus with millions of records for a key."""
    monkeypatch.setattr(shards, "MAX_RECORDS_PER_KEY", 8)


@pytest.fixture
def salted_joins(monkeypatch):
    """Treat every lookup table as too large to broadcast, and every repeated key as hot."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 2)


@pytest.fixture
def lost_outputs(spark):
    """Simulate executor loss by unregistering one map output of each new shuffle.

    Yields the affected shuffle IDs. The other map outputs remain, so the retried task must be
    consistent with them.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    lost_ids = set()
    stop_event = threading.Event()

    def unregister_map_outputs():
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                # A shuffle may be cleaned up between these calls.
                with suppress(Py4JJavaError):
                    is_finished = (
                        tracker.findMissingPartitions(shuffle_id).get().isEmpty()
                    )
                    if is_finished and tracker.getNumAvailableOutputs(shuffle_id):
                        tracker.unregisterMapOutput(shuffle_id, 0, server_id)
                        lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(unregister_map_outputs)
        yield lost_ids
        stop_event.set()
        future.result()
