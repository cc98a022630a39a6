"""Document toxicity scoring based on compression distance.

`fit` trains the two `compression_judge` dictionaries and calibrates two thresholds: the compression
gain in bytes at which a window counts as toxic, and the number of toxic windows at which a text of
a given length does. Calibration uses cross-validation, so each fold is scored with dictionaries
trained on the other folds. Scoring reads every window of every text and requires no shuffle.

A score depends only on the text. Every row is scored, even if its id is null or duplicated, and a
null or empty text scores the same as one without toxic windows. Null labels are ignored. An id or
text with conflicting labels is treated as toxic. With no labels, nothing is classified as toxic.
Long texts are not truncated, and a toxic passage counts regardless of its position. Other columns
are ignored or passed through, and empty input produces an empty result.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywood.frames import aggregate
from tallywood.llm.arrays import find_runs
from tallywood.llm.compression_judge import (
    PASSAGE_WINDOWS,
    CompressionScorer,
    Dictionaries,
    extract_words,
)
from tallywood.llm.documents import transform_texts, select_texts
from tallywood.llm.shards import Batches
from tallywood.llm.tasks import WorkerSingleton, release_memory, text_chunks, workspace
from tallywood.operators.joins import lookup_join, measure_table
from tallywood.storage import Scratch

N_FOLDS = 5
MIN_GAINS = (1, 2, 3, 4, 5, 8, 12, 18)

_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 30

Trainer = Callable[[np.ndarray], Dictionaries]
"""Trains both dictionaries on the folds selected by a boolean mask."""


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, a per-window gain threshold, and weights for `_features`."""

    dictionaries: Dictionaries
    min_gain: int
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_bytes: int = 128 << 20,
        window_words: int = 1,
    ) -> "ToxicityModel":
        """Fit the model on `labels`, which has a `toxic` value of 1 or 0 for a subset of doc_ids.

        Whole labelled documents are sampled by hash, up to `max_examples` documents and `max_bytes`
        in total. For single-word windows, the dictionaries are built from all words in the sample.
        For longer windows, they are trained on the texts with the Zstandard dictionary trainer.
        """
        with workspace(docs.sparkSession) as scratch:
            examples = scratch.table(
                _prepare_examples(docs, labels, max_examples, scratch)
            )
            examples = _sample_to_byte_limit(examples, max_bytes)
            if window_words == 1:
                train = _make_word_trainer(examples)
            else:
                train = _make_text_trainer(examples, window_words)
            folds = np.arange(N_FOLDS)
            counts_by_gain, is_toxic = _score_out_of_fold(
                examples, [train(folds != k) for k in folds]
            )
        fits = [
            _fit_logistic_regression(_features(counts), is_toxic)
            for counts in counts_by_gain
        ]
        (_, weights), min_gain = max(zip(fits, MIN_GAINS))
        return cls(train(np.full(N_FOLDS, True)), min_gain, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and `score`, the estimated probability that the text is toxic."""
        return select_texts(docs).select(
            "doc_id", self._score(docs.sparkSession).alias("score")
        )

    def without_toxic(self, docs: DataFrame, max_score: float = 0.5) -> DataFrame:
        """Return the rows of `docs` that score below `max_score`."""
        return transform_texts(
            docs, lambda df: df.filter(self._score(docs.sparkSession) < max_score)
        )

    def _score(self, spark: SparkSession) -> Column:
        scorer = WorkerSingleton(spark, CompressionScorer, *self.dictionaries)
        min_gains, weights = [self.min_gain], self.weights

        @F.arrow_udf("double")
        def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_batches:
                chunks = text_chunks([pa.record_batch({"text": texts})])
                counts = [
                    scorer.get().tallies(chunk["text"], min_gains)[0]
                    for chunk in chunks
                ]
                yield pa.array(
                    _sigmoid((_features(np.vstack(counts)) * weights).sum(axis=1))
                )

        return score(F.expr("coalesce(CAST(text AS string), '')"))


def _prepare_examples(
    docs: DataFrame, labels: DataFrame, limit: int, scratch: Scratch
) -> DataFrame:
    """Return deduplicated labelled texts with their `toxic` label and assigned `fold`."""
    valid_labels = labels.selectExpr(
        "CAST(doc_id AS bigint)", "int(boolean(toxic)) AS toxic"
    ).dropna()
    labels_by_id = aggregate(valid_labels, ["doc_id"], "max(toxic) AS toxic")
    sampled_labels = scratch.table(
        labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    labelled_df = lookup_join(
        select_texts(docs), measure_table(sampled_labels), ["doc_id"], "inner"
    )
    deduplicated_df = aggregate(labelled_df, ["text"], "max(toxic) AS toxic")
    return deduplicated_df.selectExpr("*", f"pmod(hash(text), {N_FOLDS}) AS fold")


def _sample_to_byte_limit(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Select examples in hash order, up to a total text size of `max_bytes`."""
    sizes = examples.select(F.xxhash64("text"), F.octet_length("text")).collect()
    for text_hash, n_bytes in sorted(sizes):
        if (max_bytes := max_bytes - n_bytes) < 0:
            return examples.filter(F.xxhash64("text") < text_hash)
    return examples


def _make_text_trainer(examples: DataFrame, window_words: int) -> Trainer:
    rows = examples.orderBy(F.xxhash64("text")).collect()

    def train(fold_mask: np.ndarray) -> Dictionaries:
        toxic_texts = (row.text for row in rows if fold_mask[row.fold] and row.toxic)
        non_toxic_texts = (
            row.text for row in rows if fold_mask[row.fold] and not row.toxic
        )
        return Dictionaries.from_texts(toxic_texts, non_toxic_texts, window_words)

    return train


def _make_word_trainer(examples: DataFrame) -> Trainer:
    """Build a trainer from per-word document frequencies and document totals by fold and label."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            counters = [Counter() for _ in range(2 * N_FOLDS)]
            for text, stratum in zip(
                chunk["text"].to_pylist(), chunk["cell"].to_pylist()
            ):
                counters[stratum].update(set(extract_words(text)))
            for stratum, counter in enumerate(counters):
                if counter:
                    columns = [
                        [*counter],
                        [stratum] * len(counter),
                        [*counter.values()],
                    ]
                    yield pa.record_batch(columns, ["word", "cell", "n"])

    stratified_df = examples.selectExpr("text", "2 * fold + toxic AS cell")
    sums_sql = ", ".join(
        f"int(sum(IF(cell = {stratum}, n, 0)))" for stratum in range(2 * N_FOLDS)
    )
    partial_counts_df = stratified_df.mapInArrow(
        count_doc_frequencies, "word string, cell bigint, n bigint"
    )
    counts_df = aggregate(partial_counts_df, ["word"], f"array({sums_sql}) AS counts")
    words, doc_freqs = (
        column.combine_chunks()
        for column in counts_df.toArrow().sort_by("word").columns
    )
    release_memory()
    counts = doc_freqs.flatten().to_numpy().reshape(-1, N_FOLDS, 2)
    totals = np.zeros((N_FOLDS, 2), np.int64)
    for stratum, n_examples in stratified_df.groupBy("cell").count().collect():
        totals.flat[stratum] = n_examples

    def train(fold_mask: np.ndarray) -> Dictionaries:
        n_non_toxic, n_toxic = totals[fold_mask].sum(axis=0)
        toxic_rate = n_toxic / max(n_non_toxic + n_toxic, 1)
        return Dictionaries.from_words(
            words, counts[:, fold_mask].sum(axis=1), toxic_rate
        )

    return train


def _score_out_of_fold(
    examples: DataFrame, dictionaries: Sequence[Dictionaries]
) -> tuple:
    """Return the examples' out-of-fold window counts for each of `MIN_GAINS`, and their labels."""

    # The examples are sorted by fold, so each worker needs only one scorer in memory at a time.
    def make_scorer_cache(
        *fold_dictionaries: tuple,
    ) -> Callable[[int], CompressionScorer]:
        return lru_cache(maxsize=1)(
            lambda fold: CompressionScorer(*fold_dictionaries[fold])
        )

    scorers = WorkerSingleton(
        examples.sparkSession, make_scorer_cache, *map(tuple, dictionaries)
    )

    def score_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            for start, length in zip(*find_runs(chunk["fold"].to_numpy())):
                fold_batch = chunk.slice(start, length)
                counts = scorers.get()(fold_batch["fold"][0].as_py()).tallies(
                    fold_batch["text"], MIN_GAINS
                )
                yield pa.record_batch(
                    {"toxic": fold_batch["toxic"], "tallies": [*np.hstack(counts)]}
                )

    sorted_df = examples.orderBy("fold", F.hash("text"))
    rows = sorted(
        sorted_df.mapInArrow(
            score_batches, "toxic int, tallies array<bigint>"
        ).collect()
    )
    counts = np.array([row.tallies for row in rows]).reshape(-1, len(MIN_GAINS), 3)
    return counts.swapaxes(0, 1), np.array([row.toxic for row in rows])


def _features(counts: np.ndarray) -> np.ndarray:
    """Return log1p of toxic window count, per-passage maximum and passage count, plus an intercept."""
    return np.column_stack(
        [np.log1p(counts / [1, 1, PASSAGE_WINDOWS]), np.ones(len(counts))]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularized logistic regression and return its log likelihood and weights.

    An empty text is added as a non-toxic training example.
    """
    features = np.vstack([features, _features(np.zeros((1, 3)))])
    labels = np.append(labels, 0)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probabilities) - _RIDGE_PENALTY * weights
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights += step / max(1, np.abs(step).max() / 2)
    logits = features @ weights
    return float((labels * logits - np.logaddexp(0, logits)).sum()), tuple(
        weights.tolist()
    )
