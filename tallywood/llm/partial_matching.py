"""Prediction by partial matching (PPM), with a pretrained byte context trie stored in Spark tables.

Each byte is encoded in the longest context where it occurred in training. Every longer context that
occurred without that byte adds an escape cost, with an escape count equal to the context's number of
distinct bytes (method C). Those bytes are ruled out by the escape, so they are excluded from the
next shorter context. Training uses update exclusion: a shorter context counts a byte only on its
first occurrence in a longer context.

The trie has one level per order and one row per (context, byte) pair. A node's parent is its context
without the oldest byte. A parent's bytes are a superset of its child's, so exclusions depend only on
the child and are precomputed into its `escape` cost. Each node has at most 256 bytes and 256
children, so there are no hot keys while building the trie.

See Cleary and Witten, "Data Compression Using Adaptive Coding and Partial String Matching" (1984),
and Moffat, "Implementing the PPM Data Compression Scheme" (1990).
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywood.frames import aggregate, union_all
from tallywood.functions.sql import Sql, literal
from tallywood.llm.keyed_sums import ScoringSpec, key_counts
from tallywood.llm.tasks import workspace
from tallywood.llm.token_stream import MAX_ORDER, grams
from tallywood.operators.joins import salted_join
from tallywood.storage import Scratch, stage_as_parquet

N_SYMBOLS = 256

_CONTEXT: Sql = "gram & (shiftleft(1L, 8 * level) - 1)"


@dataclass(frozen=True)
class ContextTrie:
    """A fitted PPM model. Costs are negative log10 probabilities.

    Attributes:
        symbols: The `cost` of the last byte of each `gram`, given its context of `level` bytes.
        contexts: The `escape` cost of each `context`, adjusted for exclusions.
        order: The maximum context length in bytes.
    """

    symbols: DataFrame
    contexts: DataFrame
    order: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 5) -> "ContextTrie":
        """Fit the trie by counting all contexts in `docs`, without pruning."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}")
        with workspace(docs.sparkSession) as scratch:
            max_order_counts = key_counts(docs, partial(grams, order=order), pa.int64())
            counts = stage_as_parquet(
                _count_all_levels(scratch.table(max_order_counts), order)
            )
            symbols = counts.selectExpr("level", "gram", "log10(weight / n) AS cost")
            return cls(symbols, stage_as_parquet(_compute_escapes(counts)), order)

    @property
    def tally(self) -> ScoringSpec:
        """Scoring spec for a text's byte stream length (`n_bytes`) and log10 probability (`score`)."""
        key_fn = partial(grams, order=self.order)
        return ScoringSpec(
            pa.int64(), key_fn, _code_lengths, "n_bytes bigint, score double"
        )

    def with_values(self, keys: DataFrame, scratch: Scratch) -> DataFrame:
        """Add each n-gram's total cost as `value`. Only unseen n-grams back off to lower orders."""
        max_order_costs = self.symbols.filter(f"level = {self.order}").selectExpr(
            "gram AS key", "cost"
        )
        joined = scratch.table(keys.join(max_order_costs.hint("merge"), "key", "left"))
        levels_expr = f"explode(sequence(0, {self.order})) AS level"
        backoff_paths = (
            joined.filter("cost IS NULL")
            .selectExpr(*keys.columns, levels_expr)
            .selectExpr("*", f"shiftright(key, 8 * ({self.order} - level)) AS gram")
            .selectExpr(
                *keys.columns, "level", f"explode(array(gram, ~({_CONTEXT}))) AS step"
            )
        )
        # Encode contexts as negative keys so a single join looks up both n-grams and contexts.
        cost_lookup = union_all(
            [
                self.symbols.selectExpr("level", "gram AS step", "cost"),
                self.contexts.selectExpr("level", "~context AS step", "escape"),
            ]
        )
        backoff_costs = aggregate(
            salted_join(backoff_paths, cost_lookup.hint("merge"), ["level", "step"]),
            keys.columns,
            *(
                f"max(IF(level = {level}, {name}, NULL)) AS {name}_{level}"
                for level in range(self.order + 1)
                for name in ("cost", "escape")
            ),
        )
        cost_expr = literal(math.log10(N_SYMBOLS))
        for level in range(self.order + 1):
            cost_expr = (
                f"coalesce(cost_{level}, coalesce(escape_{level}, 0) + {cost_expr})"
            )
        matched = joined.filter("cost IS NOT NULL").withColumnRenamed("cost", "value")
        return matched.unionByName(
            backoff_costs.selectExpr(*keys.columns, f"{cost_expr} AS value")
        )


def _count_all_levels(max_order_counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's count `n` at every level and the total `weight` of its `context`."""
    levels = max_order_counts.selectExpr("*", f"explode(sequence(0, {order})) AS level")
    truncated_grams = levels.selectExpr(
        "level", f"shiftright(key, 8 * ({order} - level)) AS gram"
    )
    lower_order_updates = (
        truncated_grams.filter("level > 0")
        .distinct()
        .selectExpr("level - 1", "shiftright(gram, 8)", "1L")
    )
    updates = max_order_counts.selectExpr(
        f"{order} AS level", "key AS gram", "n"
    ).union(lower_order_updates)
    by_context = updates.selectExpr("*", f"{_CONTEXT} AS context").repartition(
        "level", "context"
    )
    counts = aggregate(by_context, ["level", "context", "gram"], "sum(n) AS n")
    return counts.selectExpr(
        "*", "sum(n + 1) OVER (PARTITION BY level, context) AS weight"
    )


def _compute_escapes(counts: DataFrame) -> DataFrame:
    """Compute each context's `escape` cost. The root backs off to a uniform byte distribution."""
    parents = counts.selectExpr(
        "level + 1 AS level",
        "gram AS shorter",
        "n AS parent_n",
        "weight AS parent_weight",
    )
    children = counts.selectExpr("*", "shiftright(gram, 8) AS shorter")
    parent_total = f"coalesce(max(parent_weight), {N_SYMBOLS})"
    remaining_mass = f"({parent_total} - sum(coalesce(parent_n, 1))) / {parent_total}"
    return aggregate(
        children.join(parents.hint("merge"), ["level", "shorter"], "left"),
        ["level", "context"],
        f"log10(max(weight) / count(*) * {remaining_mass}) AS escape",
    )


def _code_lengths(costs: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    return {"n_bytes": np.diff(offsets), "score": -np.add.reduceat(costs, offsets[:-1])}
