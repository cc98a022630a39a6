"""Prefix filtering for hot LSH buckets that contain many classes, such as templated pages.

Such pages collide without meeting the similarity threshold, and verifying every pair would take
quadratic time. Their buckets are replaced by ones shared only by viable candidate pairs.

With shingles ordered rarest first, a document's `reach` at a shingle is the total normalised weight
of that shingle and all later ones. The reaches of two documents at their first common shingle give
an upper bound on their similarity, so they only need buckets for shingles where that bound meets
the threshold. A page with enough unique words has no such shingles, and no matching pair is lost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywood.frames import aggregate
from tallywood.functions.sql import literal
from tallywood.llm.arrays import parent_indices
from tallywood.llm.documents import ROW_KEY, join_to_texts
from tallywood.llm.prob_minhash import Shingles
from tallywood.llm.shards import Batches
from tallywood.llm.tasks import text_chunks
from tallywood.operators.joins import salted_join
from tallywood.storage import Scratch

# Shuffling a document's shingles costs about as much as verifying it against this many others.
MAX_CLASSES_PER_BUCKET = 512

_TOLERANCE = 1e-6


def split_hot_buckets(
    candidates: DataFrame, n_words: int, threshold: float, scratch: Scratch
) -> DataFrame:
    """Replace hot `buckets` with rare-shingle buckets, dropping rows that have no buckets left.

    `candidates` must also have `class_id` and `text` columns.
    """
    members = candidates.selectExpr(*ROW_KEY, "class_id", "explode(buckets) AS bucket")
    bucket_sizes = aggregate(members, ["bucket"], "count(DISTINCT class_id) AS crowd")
    hot_buckets = scratch.table(
        bucket_sizes.filter(f"crowd > {MAX_CLASSES_PER_BUCKET}")
    )
    if hot_buckets.isEmpty():
        return candidates
    members = scratch.table(salted_join(members, hot_buckets.hint("merge"), ["bucket"]))
    hot_docs = join_to_texts(candidates, members.filter("crowd IS NOT NULL"), "semi")
    rare_shingles = _prefix_shingles(
        scratch.table(_shares(hot_docs, n_words)), threshold, scratch
    )
    rebucketed = (
        members.filter("crowd IS NULL")
        .select(*rare_shingles.columns)
        .union(rare_shingles)
    )
    buckets = aggregate(rebucketed, ROW_KEY, "collect_set(bucket) AS buckets")
    return scratch.table(join_to_texts(candidates.drop("buckets"), buckets))


def _shares(docs: DataFrame, n_words: int) -> DataFrame:
    """Return each document's shingle hashes as `bucket`, with normalised weights as `share`."""

    def explode_shingles(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            hashes, weights, offsets = Shingles.of(chunk["text"], n_words)
            row_idx = parent_indices(np.diff(offsets))
            rows = chunk.drop_columns("text").take(row_idx)
            normalised_weights = (
                weights / np.add.reduceat(weights, offsets[:-1])[row_idx]
            )
            columns = [*rows.columns, hashes.view(np.int64), normalised_weights]
            yield pa.record_batch(columns, [*rows.schema.names, "bucket", "share"])

    schema = "doc_id bigint, variant int, class_id bigint, bucket bigint, share double"
    return docs.select(*ROW_KEY, "class_id", "text").mapInArrow(
        explode_shingles, schema
    )


def _prefix_shingles(
    shingles: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Keep shingles that could be the first one shared with a similar document of another class."""
    min_similarity = literal(threshold - _TOLERANCE)

    def join_cross_class_stats(df: DataFrame, agg_expr: str) -> DataFrame:
        stats = aggregate(
            df, ["bucket"], agg_expr, "min(class_id) < max(class_id) AS is_mixed"
        )
        cross_class_stats = scratch.table(stats.filter("is_mixed").drop("is_mixed"))
        return salted_join(df, cross_class_stats.hint("merge"), ["bucket"], "inner")

    reach_expr = "sum(share) OVER (PARTITION BY doc_id, variant ORDER BY n DESC, bucket) AS reach"
    with_reach = join_cross_class_stats(shingles, "count(*) AS n").selectExpr(
        "*", reach_expr
    )
    prefixes = scratch.table(with_reach.filter(f"reach >= {min_similarity}"))
    bound_meets_threshold = f"1 / (1 / reach + 1 / best - 1) >= {min_similarity}"
    candidates = join_cross_class_stats(prefixes, "max(reach) AS best").filter(
        bound_meets_threshold
    )
    return candidates.select(*ROW_KEY, "bucket")
