"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Two documents share an edge if their signatures match in a band and their exact probability Jaccard
similarity meets the threshold. A duplicate class is a connected component of this graph. No edge
between classes is missed, even in large buckets, and a bucket's pairs are never materialized:

1. Filter out exact duplicates and documents that share no bucket (most of the corpus).
2. Sort the rest to colocate likely duplicates and verify them in chunks. Repeat this sweep with one
   representative per class, which merges groups of any size in linear time.
3. Split buckets that still contain many classes using `rare_shingles`.
4. In buckets with multiple classes, compare minority-class members against all members. This runs
   in tiles, each a pair of size-bounded blocks.

Null texts and texts without words never match. Rows with a null id are skipped, get no class and
are kept. Rows with the same id belong to the same class. A very long text gets its own block and is
compared in full. Extra columns are ignored or passed through, and empty input yields empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallywood.frames import aggregate, only_row, union_all
from tallywood.llm.arrays import (
    bounded_slices,
    list_offsets,
    lists,
    parent_indices,
    find_runs,
)
from tallywood.llm.components import EDGE_SCHEMA, connected_components
from tallywood.llm.documents import (
    ROW_KEY,
    TEXT_DIGEST,
    join_to_texts,
    select_texts_with_id,
    transform_texts,
    with_first_id,
)
from tallywood.llm.near_links import find_verified_edges
from tallywood.llm.prob_minhash import Shingles, band_buckets, compute_signatures
from tallywood.llm.rare_shingles import split_hot_buckets
from tallywood.llm.shards import Batches
from tallywood.llm.tasks import text_chunks, workspace
from tallywood.operators.joins import salted_join
from tallywood.storage import Scratch, stage_as_parquet

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 2048
BLOCKS_PER_TASK = 8
LINKS_WORTH_A_SWEEP = 200

# Sweeps are only an optimization, so they check a document's top candidates. Tiles cover the rest.
MATES_PER_SWEEP = 34


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    With the defaults, the false negative rate for a pair exactly at the threshold is 3 per million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_registers: int = 5


def near_duplicate_classes(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return doc_id, `class_id` (the minimum id in its class) and `kept` (whether they match)."""
    ids = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id")
    return salted_join(ids, _find_duplicates(docs, rule), ["doc_id"]).selectExpr(
        "doc_id", "coalesce(class_id, doc_id) AS class_id", "class_id IS NULL AS kept"
    )


def remove_near_duplicates(
    docs: DataFrame,
    rule: MinHashConfig = MinHashConfig(),
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Drop near duplicates from `docs`. Rows with the same id and text are also deduplicated.

    An upstream step may have removed the text that near duplicates share, leaving fragments that no
    longer match. Pass the original documents as `uncut` to include them in the comparison. Each
    class then keeps its lowest id that is present in `docs`.
    """
    if uncut is None:
        duplicates = _find_duplicates(docs, rule)
    else:
        combined = docs.select("doc_id", "text").union(uncut.select("doc_id", "text"))
        duplicates = _duplicates_within(docs, _find_duplicates(combined, rule))
    duplicate_keys = (
        select_texts_with_id(docs).drop("text").join(duplicates, "doc_id", "semi")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        tiebreaker = "to_json(struct(* EXCEPT (text))) AS tie"
        row_number = (
            "row_number() OVER (PARTITION BY doc_id, variant ORDER BY tie) AS number"
        )
        with_id = df.filter("doc_id IS NOT NULL").selectExpr("*", tiebreaker)
        deduplicated = join_to_texts(
            with_id.selectExpr("*", row_number).filter("number = 1"),
            duplicate_keys,
            "anti",
        )
        return deduplicated.select(*df.columns).union(df.filter("doc_id IS NULL"))

    return transform_texts(docs, deduplicate)


def _duplicates_within(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the documents in `docs` whose class has a member with a lower id in `docs`."""
    members = duplicates.union(duplicates.select("class_id", "class_id").distinct())
    in_docs = stage_as_parquet(
        members.join(docs.select("doc_id").hint("merge"), "doc_id", "semi")
    )
    min_ids = aggregate(in_docs, ["class_id"], "min(doc_id) AS first_id")
    return in_docs.join(
        min_ids.selectExpr("first_id AS doc_id").hint("merge"), "doc_id", "anti"
    )


def _find_duplicates(docs: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Materialize doc_id and class_id for all documents except the lowest id in each class."""
    texts = select_texts_with_id(docs)
    with workspace(docs.sparkSession) as scratch:
        sketches = with_first_id(_compute_sketches(texts, rule), scratch)
        exact_duplicates = sketches.filter("doc_id > first_id").select(
            "doc_id", "first_id"
        )
        candidates = _find_candidates(
            sketches.filter("doc_id = first_id"), texts, scratch
        )
        components = connected_components(
            _find_edges_by_sweep(candidates, rule, scratch), scratch
        )
        labelled = candidates.join(
            components.toDF("doc_id", "root"), "doc_id", "left"
        ).selectExpr(*candidates.columns, "coalesce(root, doc_id) AS class_id")
        labelled = split_hot_buckets(
            labelled, rule.shingle_words, rule.threshold, scratch
        )
        (n_blocks,) = only_row(labelled, f"coalesce(sum(weight), 0) DIV {BLOCK_BYTES}")
        cells = _build_cells(labelled.drop("text"), n_blocks, scratch)
        tiles = join_to_texts(labelled.drop("class_id"), _build_tiles(cells, scratch))
        edges = (
            scratch.table(_tile_links(tiles, rule))
            .union(components)
            .union(exact_duplicates)
        )
        return stage_as_parquet(
            connected_components(edges, scratch).toDF("doc_id", "class_id")
        )


def _compute_sketches(texts: DataFrame, rule: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, BLOCK_ROWS):
            shingles = Shingles.of(chunk["text"], rule.shingle_words)
            signatures = compute_signatures(
                shingles, rule.n_bands * rule.band_registers
            )
            buckets = band_buckets(signatures, rule.n_bands).ravel()
            bucket_lists = lists(buckets, rule.n_bands * np.arange(len(chunk) + 1))
            sketches = chunk.drop_columns("text").append_column("buckets", bucket_lists)
            yield sketches.filter(np.diff(shingles.offsets) > 0)

    schema = "doc_id bigint, variant int, digest binary, buckets array<bigint>"
    return texts.selectExpr("*", TEXT_DIGEST).mapInArrow(sketch_batches, schema)


def _find_candidates(
    sketches: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return documents that share `buckets`, with text and `anchor` (those buckets' minimum id)."""
    members = sketches.selectExpr(*ROW_KEY, "explode(buckets) AS bucket")
    id_ranges = aggregate(
        members, ["bucket"], "min(doc_id) AS least", "max(doc_id) AS most"
    )
    shared_buckets = scratch.table(id_ranges.filter("least < most").drop("most"))
    candidates = aggregate(
        salted_join(members, shared_buckets.hint("merge"), ["bucket"], "inner"),
        ROW_KEY,
        "collect_set(bucket) AS buckets",
        "min(least) AS anchor",
    )
    weight = f"greatest(octet_length(text), {BLOCK_BYTES // BLOCK_ROWS}) AS weight"
    return scratch.table(
        join_to_texts(texts.dropDuplicates(ROW_KEY), candidates).selectExpr("*", weight)
    )


def _find_edges_by_sweep(
    candidates: DataFrame, rule: MinHashConfig, scratch: Scratch
) -> DataFrame:
    def verify_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, BLOCK_ROWS):
            yield find_verified_edges(
                chunk, rule.shingle_words, rule.threshold, MATES_PER_SWEEP
            )

    remaining = candidates.selectExpr("doc_id AS class_id", "anchor", "buckets", "text")
    edge_dfs = []
    while True:
        edge_dfs.append(
            scratch.table(
                remaining.orderBy("anchor", "class_id").mapInArrow(
                    verify_batches, EDGE_SCHEMA
                )
            )
        )
        if edge_dfs[-1].count() < LINKS_WORTH_A_SWEEP:
            return union_all(edge_dfs)
        remaining = remaining.join(
            edge_dfs[-1].selectExpr("node AS class_id"), "class_id", "anti"
        )


def _members_by_class(batches: Batches) -> Batches:
    """Split sorted documents into blocks and group each block's members by bucket and class."""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows in bounded_slices(batch["weight"].to_numpy(), BLOCK_BYTES):
            buckets = batch["buckets"][rows]
            members = batch[rows].select([*ROW_KEY, "class_id"])
            keys = buckets.flatten().to_numpy()
            row_idx = parent_indices(np.diff(list_offsets(buckets)))
            order = np.lexsort((members["class_id"].to_numpy()[row_idx], keys))
            keys = keys[order]
            members = members.take(row_idx[order])
            starts, _ = find_runs(keys, members["class_id"].to_numpy())
            block_id += 1
            yield pa.record_batch(
                {
                    "bucket": keys[starts],
                    "block": np.full(len(starts), block_id),
                    "class_id": members["class_id"].take(starts),
                    "members": lists(
                        members.to_struct_array(), np.append(starts, len(keys))
                    ),
                }
            )


def _build_cells(labelled: DataFrame, n_blocks: int, scratch: Scratch) -> DataFrame:
    """Group the `members` of each multi-class bucket by `block` and `is_minority`.

    The tile count is quadratic in the block count, so coalesce to let each task fill several blocks.
    """
    sorted_docs = labelled.orderBy("anchor", "class_id", *ROW_KEY)
    by_class = scratch.table(
        sorted_docs.coalesce(1 + n_blocks // BLOCKS_PER_TASK).mapInArrow(
            _members_by_class,
            "bucket bigint, block bigint, class_id bigint, "
            "members array<struct<doc_id: bigint, variant: int, class_id: bigint>>",
        )
    )
    bucket_stats = aggregate(
        by_class,
        ["bucket"],
        "max_by(class_id, size(members)) AS majority",
        "min(class_id) < max(class_id) AS is_mixed",
    )
    mixed_buckets = salted_join(
        by_class, scratch.table(bucket_stats.filter("is_mixed")), ["bucket"], "inner"
    )
    return scratch.table(
        aggregate(
            mixed_buckets.selectExpr("*", "class_id != majority AS is_minority"),
            ["bucket", "block", "is_minority"],
            "flatten(collect_list(members)) AS members",
        )
    )


def _build_tiles(cells: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members to compare for each pair of blocks (`low`, `high`)."""
    minority_cells = cells.filter("is_minority").selectExpr(
        "bucket", "block AS other_block", "members AS other_members"
    )
    sides = salted_join(cells, minority_cells, ["bucket"], "inner").selectExpr(
        "least(block, other_block) AS low",
        "greatest(block, other_block) AS high",
        "stack(2, block, members, other_block, other_members) AS (side, members)",
    )
    members_expr = "array_distinct(flatten(collect_list(members))) AS members"
    tiles = aggregate(sides, ["low", "high", "side"], members_expr)
    return scratch.table(tiles.selectExpr("low", "high", "side", "inline(members)"))


def _tile_links(tiles: DataFrame, rule: MinHashConfig) -> DataFrame:
    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        batch = pa.concat_batches(tile.to_batches())
        if key[0] == key[1]:
            batch = batch.drop_columns("side")
        return pa.table(find_verified_edges(batch, rule.shingle_words, rule.threshold))

    return tiles.groupBy("low", "high").applyInArrow(verify_tile, EDGE_SCHEMA)
