"""Score documents by their log probability under a language model.

The main model is the PPM model in `partial_matching`, with a unigram model as a baseline. Neither
prunes its counts, so the model tables grow with the training corpus and are never collected to the
driver. `keyed_sums` joins the documents to these tables.

Null text is treated as empty, and empty text consists only of the end marker. Every row is scored
separately and counted in training, including duplicates, regardless of id. Very long texts are not
split and need about 30 times their size in memory. A model fitted on an empty corpus assigns a
uniform probability to all bytes. Extra columns are ignored, and empty input yields empty output.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallywood.frames import only_row
from tallywood.llm.keyed_sums import ScoringSpec, key_counts, scores
from tallywood.llm.partial_matching import ContextTrie
from tallywood.llm.tasks import workspace
from tallywood.llm.token_stream import tokens
from tallywood.sources.tables import write_table
from tallywood.storage import (
    Scratch,
    join_path,
    escape_glob,
    find_latest_snapshot,
    new_snapshot_path,
    stage_as_parquet,
    write_manifest,
)

SMOOTHING = 0.1
MANIFEST = "language_model.json"

_TABLES = ("words", "symbols", "contexts")


@dataclass(frozen=True)
class WordFrequencies:
    """Unigram model: the count `n` per token (`key`), total token count and vocabulary size."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "WordFrequencies":
        """Count token occurrences across all documents."""
        with workspace(docs.sparkSession):
            return cls.of(stage_as_parquet(key_counts(docs, tokens, pa.binary())))

    @classmethod
    def of(cls, counts: DataFrame) -> "WordFrequencies":
        """Build the model from materialized token counts."""
        return cls(counts, *only_row(counts, "coalesce(sum(n), 0)", "count(*)"))

    @property
    def tally(self) -> ScoringSpec:
        """Scoring spec for token count, in-vocabulary count and smoothed log10 probability."""
        total = self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        schema = "n_tokens bigint, n_known bigint, base_score double"
        return ScoringSpec(pa.binary(), tokens, partial(_word_totals, total), schema)

    def with_values(self, keys: DataFrame, scratch: Scratch) -> DataFrame:
        """Add each token's training count as `value`, or 0 if it is out of vocabulary."""
        joined = keys.join(self.counts.hint("merge"), "key", "left")
        return joined.selectExpr(*keys.columns, "double(coalesce(n, 0)) AS value")


def _word_totals(
    total: float, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "n_tokens": np.diff(offsets),
        "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
        "base_score": np.add.reduceat(
            np.log10((counts + SMOOTHING) / total), offsets[:-1]
        ),
    }


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model and unigram baseline that can be saved, loaded and used to score any corpus."""

    words: WordFrequencies
    trie: ContextTrie

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 5) -> "LanguageModel":
        """Fit the model on all of `docs`, using contexts of up to `order` bytes."""
        trie = ContextTrie.fit(docs, order)
        return cls(WordFrequencies.fit(docs), trie)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning doc_id and the following columns.

        n_tokens, n_known   token count (including the end marker) and in-vocabulary token count
        train_tokens        total number of tokens in the training corpus
        base_score, score   log10 probability under the unigram baseline and the PPM model
        bits_per_byte       code length under the PPM model; high for noisy or foreign-language text
        """
        return scores(docs, [self.words, self.trie]).selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            f"{self.words.n_tokens}L AS train_tokens",
            "base_score",
            "score",
            "-score / log10(2) / n_bytes AS bits_per_byte",
        )

    def save(self, path: str) -> None:
        """Save the model as a new snapshot under `path`. The snapshot is committed atomically."""
        spark = self.words.counts.sparkSession
        snapshot_path = new_snapshot_path(spark, path)
        for name, table in zip(
            _TABLES, (self.words.counts, self.trie.symbols, self.trie.contexts)
        ):
            write_table(table, snapshot_path, name)
        write_manifest(
            spark, join_path(snapshot_path, MANIFEST), {"order": self.trie.order}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the latest committed snapshot under `path`."""
        if not (snapshot := find_latest_snapshot(spark, path, MANIFEST)):
            raise FileNotFoundError(f"No saved language model in {path}")
        snapshot_path, manifest = snapshot
        counts, *trie_tables = (
            spark.read.parquet(join_path(escape_glob(snapshot_path), name))
            for name in _TABLES
        )
        return cls(
            WordFrequencies.of(counts), ContextTrie(*trie_tables, manifest["order"])
        )
