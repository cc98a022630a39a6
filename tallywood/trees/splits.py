"""Find the exact best split for many nodes of any size at once, without sorting their values.

A single aggregation builds class histograms per node, feature and coarse bin. Splits on bin
boundaries are scored from those counts, and the concavity of impurity bounds the gain of any split
inside a bin. The points are then joined to the bins that could still compete with the best split so
far (the open bins) and re-aggregated into finer bins, until no open bins remain. This shuffles bin
counts rather than rows. (Based on CLOUDS: Alsabti, Ranka and Singh, 1998.)

Two optimizations avoid most of that work below the root. Low-cardinality features use histogram
subtraction: only the smaller sibling is counted, and its counts are subtracted from the parent's to
get the larger sibling's. And once a level's remaining values are few enough to sort, each value
gets its own bin from the start, so no bin needs refinement and the level takes a single pass.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tallywood.frames import aggregate, create_small_df, sort_report, union_all
from tallywood.functions import binning
from tallywood.functions.sql import (
    Sql,
    array_of,
    constant_array,
    column_list,
    literal,
    inline_rows,
)
from tallywood.operators.joins import Measured, lookup_join, measure_table
from tallywood.storage import Scratch, checkpoint, preserve_single_partition
from tallywood.trees.contenders import filter_candidate_bins
from tallywood.trees.nodes import CountColumns
from tallywood.trees.points import Points
from tallywood.trees.settings import TreeSettings

BINS_PER_TASK = 250_000
MAX_SUBTRACTED_BINS = 4096


@dataclass(frozen=True)
class ParentLevelStats:
    """Statistics and node mappings for a tree level, derived from its parent level.

    The level's points have an `is_larger` column, which flags the larger sibling when both siblings
    are still active.

    Attributes:
        to_larger_child: Maps each row's `node` to that larger child, dropping rows without one.
        sibling: SQL expression for the sibling of `node`.
        largest_node: Upper bound on the number of points in any node.
        n_points: Upper bound on the total number of points across all nodes.
    """

    to_larger_child: Callable[[DataFrame], DataFrame]
    sibling: Sql
    largest_node: int
    n_points: int


class SplitSearch:
    """Finds the best split per node, or per node and feature if `per_feature` is set.

    The per-feature search also evaluates pure nodes, which a tree would leave unsplit.
    """

    def __init__(
        self,
        points: Points,
        node_key: Sequence[str],
        settings: TreeSettings,
        scratch: Scratch,
        per_feature: bool = False,
    ):
        self._scratch = scratch
        self._points = points
        self._node_key = list(node_key)
        self._settings = settings
        self._contest = [*node_key, "feature"] if per_feature else list(node_key)
        self._impurity_floor = -1.0 if per_feature else settings.impurity_floor
        # With early stopping the bins determine the split, so they must not depend on point counts.
        self._bin_size = literal(float("inf")) if settings.tolerance else "in_points"
        self._weights = [*points.count_columns, "points"]
        self._whole_range = {
            "parent": "0D",
            "next_value": "double(NULL)",
            "least_cost": literal(float("inf")),
        } | {
            f"{side}_{weight}": "0L"
            for side in ("before", "after")
            for weight in self._weights
        }
        self._features = range(len(points.features))
        self._few_valued: list[int] | None = None
        self._last_bins: DataFrame | None = None

    def run(
        self, points_df: DataFrame, parent_stats: ParentLevelStats | None = None
    ) -> Measured:
        """Find the best splits for the nodes in `points_df`, which holds points and their node keys.

        The result has each node's key, `class_counts`, `feature`, `threshold`, `left_counts`,
        `left_points` and `right_points`; `feature` is null if the node can't be split. The metrics
        `smallest_child`, `largest_child` and `all_children` in its `facts` are point counts, or None
        if no node was split. If `parent_stats` is given, the nodes are children of those in the
        previous search.
        """
        n_refined = f"least(in_points, {binning.max_finer_bins(self._bin_size)})"
        child_sizes = "before_points + in_points, after_points"
        if parent_stats is None:
            bins_df = self._histogram(points_df, self._features, [])
            retained = self._features
        else:
            bins_df = self._histogram_below(points_df, parent_stats)
            retained = self._few_valued
        scored_df = self._last_bins = self._scratch.table(
            self._judged(bins_df, self._contest, retained)
        )
        open_bins_by_pass = []
        while True:
            candidates = measure_table(
                preserve_single_partition(scored_df.filter("is_kept")),
                open_features="collect_set(IF(is_open, feature, NULL))",
                max_finer_bins=f"sum(IF(is_open, {n_refined}, 0))",
                smallest_child=f"min(IF(is_best, least({child_sizes}), NULL))",
                largest_child=f"max(IF(is_best, greatest({child_sizes}), NULL))",
                all_children="sum(IF(is_best, before_points + in_points + after_points, NULL))",
            )
            if not candidates.facts.open_features:
                return candidates.narrowed(self._as_splits(candidates.frame))
            open_bins_by_pass.append(
                candidates.narrowed(candidates.frame.filter("is_open"))
            )
            refined_df = self._histogram(
                points_df, sorted(candidates.facts.open_features), open_bins_by_pass
            )
            if n_extra_tasks := candidates.facts.max_finer_bins // BINS_PER_TASK:
                shard = f"pmod(xxhash64(feature, parent), {1 + n_extra_tasks}) AS shard"
                refined_df = self._judged(
                    refined_df.selectExpr("*", shard), [*self._contest, "shard"]
                )
            bins_df = union_all(
                [refined_df, candidates.frame.filter("NOT is_open")]
            ).select(*bins_df.columns)
            scored_df = self._scratch.table(self._judged(bins_df, self._contest))

    def _histogram_below(
        self, points_df: DataFrame, parent_stats: ParentLevelStats
    ) -> DataFrame:
        """Build the initial histogram for a non-root level, reusing the parent level's counts."""
        if self._few_valued is None:
            self._few_valued = self._few_valued_features()
        low_cardinality = self._few_valued
        high_cardinality = [
            feature for feature in self._features if feature not in low_cardinality
        ]
        cores = points_df.sparkSession.sparkContext.defaultParallelism
        values_per_task = len(high_cardinality) * max(
            parent_stats.largest_node, parent_stats.n_points / cores
        )
        is_sortable = values_per_task <= BINS_PER_TASK and not self._settings.tolerance
        initial_bin = binning.value_bin if is_sortable else binning.coarse_bin
        histogram_df = self._histogram(
            points_df, high_cardinality, [], initial_bin, in_smaller=low_cardinality
        )
        if not low_cardinality:
            return histogram_df

        is_low_cardinality = f"feature IN ({', '.join(map(str, low_cardinality))})"
        other_columns = [name for name in histogram_df.columns if name != "node"]
        node_row = {"node": "node", "sign": "1"}
        sibling_row = {"node": parent_stats.sibling, "sign": "-1"}
        signed_df = histogram_df.selectExpr(
            *other_columns, inline_rows([node_row, sibling_row])
        )
        parent_df = parent_stats.to_larger_child(
            self._last_bins.filter(is_low_cardinality)
        )
        terms_df = union_all(
            [signed_df.filter(f"sign = 1 OR {is_low_cardinality}"), parent_df]
        )
        sums_df = aggregate(
            terms_df.repartition(*self._node_key),
            [*self._node_key, "feature", "low", "high"],
            "max(bin) AS bin",
            *(
                f"sum(coalesce(sign, 1) * in_{name}) AS in_{name}"
                for name in self._weights
            ),
        )
        range_exprs = (f"{sql} AS {name}" for name, sql in self._whole_range.items())
        return (
            sums_df.filter("in_points > 0")
            .selectExpr("*", *range_exprs)
            .select(*histogram_df.columns)
        )

    def _few_valued_features(self) -> list[int]:
        """Return the low-cardinality features: those with few root bins, each with a single value."""
        is_exact = f"every(low = high) AND count(DISTINCT low) <= {MAX_SUBTRACTED_BINS} AS is_exact"
        flags_df = aggregate(
            preserve_single_partition(self._last_bins), ["feature"], is_exact
        )
        return sorted(feature for feature, _ in flags_df.filter("is_exact").collect())

    def _histogram(
        self,
        points_df: DataFrame,
        features: Sequence[int],
        open_bins_by_pass: Sequence[Measured],
        initial_bin: Callable[[Sql], Sql] = binning.coarse_bin,
        in_smaller: Sequence[int] = (),
    ) -> DataFrame:
        """Build histograms for `features`, restricted to the open bins of earlier passes.

        Features listed in `in_smaller` are also counted, except in the larger of two siblings.
        """
        count_columns, features = self._points.count_columns, [*features, *in_smaller]
        columns = [self._points.value_columns[feature] for feature in features]
        values = array_of(columns)
        if in_smaller:
            values = f"IF(is_larger, {array_of(columns[: -len(in_smaller)])}, {values})"
        base_columns = [*self._node_key, *count_columns, "value"]
        bin_key = [*self._node_key, "feature", "bin"]
        binned_df = points_df.selectExpr(
            "*", f"posexplode({values}) AS (place, value)"
        ).selectExpr(
            *base_columns,
            f"{constant_array(features, 'int')}[place] AS feature",
            f"{initial_bin('value')} AS bin",
            *(f"{sql} AS {name}" for name, sql in self._whole_range.items()),
        )
        for open_bins in open_bins_by_pass:
            binned_df = lookup_join(
                binned_df.drop(*self._whole_range), open_bins, bin_key, "inner"
            ).selectExpr(
                *base_columns,
                "feature",
                f"{binning.refine_bin('value', 'low', 'high', self._bin_size)} AS bin",
                *self._whole_range,
            )
        return aggregate(
            binned_df,
            [*self._whole_range, *bin_key],
            "min(value) AS low",
            "max(value) AS high",
            *(f"sum({name}) AS in_{name}" for name in count_columns),
            "count(*) AS in_points",
        )

    def _judged(
        self,
        bins_df: DataFrame,
        keys: Sequence[str],
        retained_features: Sequence[int] = (),
    ) -> DataFrame:
        filter_args = (
            self._weights,
            self._settings,
            self._impurity_floor,
            retained_features,
        )

        def filter_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return filter_candidate_bins(batches, *filter_args)

        flag_exprs = (f"false AS {name}" for name in ("is_best", "is_open", "is_kept"))
        cumulative_df = self._as_own_parents(bins_df, keys).selectExpr("*", *flag_exprs)
        return cumulative_df.groupBy(*keys).applyInArrow(
            filter_bins, cumulative_df.schema
        )

    def _as_own_parents(self, bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute each bin's cumulative counts and next value from its siblings and parent.

        Bins refined from the same `parent` inherit its `before_*`, `after_*` and `next_value`.
        The first window is partitioned by `keys` only, so that its shuffle and sort are reused by
        the sums over siblings and by a later grouping on `keys`.
        """
        key_window = f"PARTITION BY {column_list(keys)} ORDER BY feature, parent, low"
        next_bin_expr = (
            f"lead(struct(feature, parent, low)) OVER ({key_window}) AS next_bin"
        )
        is_sibling = "next_bin.feature = feature AND next_bin.parent = parent"
        sibling_window = (
            f"PARTITION BY {column_list(keys)}, feature, parent ORDER BY low"
        )
        updates = {
            "parent": "low",
            "next_value": f"IF({is_sibling}, next_bin.low, next_value)",
        }
        sum_exprs = []
        for weight in self._weights:
            sum_exprs += [
                f"sum(in_{weight}) OVER ({sibling_window} ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"
                f" AS {name}_{weight}"
                for name, end in (
                    ("through", "CURRENT ROW"),
                    ("all", "UNBOUNDED FOLLOWING"),
                )
            ]
            updates[f"before_{weight}"] = (
                f"before_{weight} + through_{weight} - in_{weight}"
            )
            updates[f"after_{weight}"] = (
                f"after_{weight} + all_{weight} - through_{weight}"
            )
        sums_df = bins_df.selectExpr("*", next_bin_expr).selectExpr("*", *sum_exprs)
        return sums_df.selectExpr(
            *(f"{updates.get(name, name)} AS {name}" for name in bins_df.columns)
        )

    def _as_splits(self, best_bins_df: DataFrame) -> DataFrame:
        counts = self._points.count_columns
        midpoint = "high / 2 + next_value / 2"
        return best_bins_df.selectExpr(
            *self._node_key,
            "IF(is_best, feature, NULL) AS feature",
            f"IF(is_best, IF({midpoint} < next_value, {midpoint}, high), NULL) AS threshold",
            f"{array_of(f'before_{c} + in_{c} + after_{c}' for c in counts)} AS class_counts",
            f"IF(is_best, {array_of(f'before_{c} + in_{c}' for c in counts)}, NULL) AS left_counts",
            "before_points + in_points AS left_points",
            "after_points AS right_points",
        )


def best_split_per_feature(points: Points, settings: TreeSettings) -> DataFrame:
    """Return the best single split for each feature of one training set.

    `gain` is the impurity decrease per row. A feature with no valid split has nulls in every
    column except its name.
    """
    with Scratch(points.frame.sparkSession) as scratch:
        result = SplitSearch(points, ["tree"], settings, scratch, per_feature=True).run(
            points.frame
        )
        result = result.narrowed(checkpoint(result.frame))
    counts = CountColumns(len(points.classes), settings.impurity)
    splits_df = result.frame.filter("feature IS NOT NULL").selectExpr(
        "feature AS position",
        "threshold",
        f"{counts.gain} / {counts.n_rows} AS gain",
        f"{counts.n_left} AS left_rows",
        "left_counts",
        f"{counts.n_right} AS right_rows",
        f"{array_of(counts.right)} AS right_counts",
    )
    features_df = create_small_df(
        points.frame.sparkSession,
        enumerate(points.features),
        "position int, feature string",
    )
    report_df = lookup_join(features_df, result.narrowed(splits_df), ["position"])
    return sort_report(report_df, "position").drop("position")
