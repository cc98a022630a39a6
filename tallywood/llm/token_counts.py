"""Maintain exact token counts incrementally under edits, without re-encoding whole documents.

`index_tokens` builds a `CountTree` per document whose leaves are runs of pre-tokens; store it with
the text. `apply_edits` finds the leaves affected by each edit, re-encodes only those, and updates
their ancestors' sums. Its result can be stored and edited again. Neither step shuffles.

Each row gets its own result, even if its id is null or duplicated. Null texts are treated as empty
and have no tokens. Very long texts are counted in full, and an edit still re-encodes only a few
leaves. Other columns are ignored, and empty input gives an empty result.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallywood.frames import aggregate, union_all
from tallywood.llm.arrays import list_offsets, lengths_to_offsets
from tallywood.llm.count_tree import CountTree, Edit, Region, spliced
from tallywood.llm.documents import select_texts
from tallywood.llm.tasks import text_chunks
from tallywood.llm.tokenizing import Encoder, Vocabulary
from tallywood.llm.words import pre_tokenize

LEAF_WORDS = 16
MAX_LEAF_WORDS = 4 * LEAF_WORDS

EDITS_TYPE = "array<struct<start: bigint, end: bigint, text: string>>"

_INDEXED_SCHEMA = "doc_id bigint, text string, tree binary, n_tokens bigint"


def index_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id, text, the serialized `tree` and `n_tokens`, excluding special tokens."""
    encoders = vocabulary.encoders(docs.sparkSession)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            doc_sums = _cumulative_counts(encoders.get(), chunk["text"])
            trees = [
                CountTree.over(_build_leaves(prefix_sums)) for prefix_sums in doc_sums
            ]
            yield _build_indexed_batch(chunk["doc_id"], chunk["text"], trees)

    return select_texts(docs).mapInArrow(index_batches, _INDEXED_SCHEMA)


def with_edits(indexed_docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Collect a log of doc_id, start, end and text into the `edits` column of `indexed_docs`.

    Each edit is attached to every row with its id. Edits with null or unmatched ids are dropped.

    The log may be heavily skewed toward one document, so deletions with the same start are first
    merged into the longest. Every other edit adds text, so a list's length is bounded by the number
    of distinct positions plus the number of characters in the result.
    """
    valid_edits = edit_log.filter("doc_id IS NOT NULL AND start IS NOT NULL")
    is_deletion = "coalesce(text, '') = ''"
    deletions = aggregate(
        valid_edits.filter(is_deletion), ["doc_id", "start"], "max(end) AS end"
    )
    additions = valid_edits.filter(f"NOT {is_deletion}").select(
        "doc_id", "start", "end", "text"
    )
    collect_expr = "collect_list(struct(start, end, text)) AS edits"
    edits = aggregate(union_all([additions, deletions]), ["doc_id"], collect_expr)
    return indexed_docs.drop("edits").join(edits, "doc_id", "left")


def apply_edits(indexed_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the `edits` column, of `EDITS_TYPE`, to documents indexed with the same vocabulary.

    An edit replaces the characters in [`start`, `end`) with its text. All positions refer to the
    original text and are clamped to its bounds. Edits are applied in order of start, end and text,
    and an edit that overlaps an earlier one starts where that one ends.
    A null end is an insertion, a null text is a deletion, and an edit with a null start is ignored.

    Returns the columns of `index_tokens` for the new texts, followed by `n_tokens_before` and
    `n_chars_encoded`, the total length of the re-encoded regions.
    """
    encoders = vocabulary.encoders(indexed_docs.sparkSession)

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _apply_edits_to_batch(encoders.get(), chunk)
            for chunk in text_chunks(batches)
        )

    inputs = indexed_docs.selectExpr(
        "doc_id", "text", "tree", f"CAST(edits AS {EDITS_TYPE})"
    )
    return inputs.mapInArrow(
        edit_batches,
        f"{_INDEXED_SCHEMA}, n_tokens_before bigint, n_chars_encoded bigint",
    )


def _apply_edits_to_batch(encoder: Encoder, chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = chunk["text"].to_pylist()
    trees = [
        CountTree.from_bytes(serialized) for serialized in chunk["tree"].to_pylist()
    ]
    if any(tree.n_chars != len(text) for tree, text in zip(trees, texts)):
        raise ValueError("A text was changed without its tree; index it again")
    n_tokens_before = [tree.n_tokens for tree in trees]
    affected_regions = [
        list(tree.regions(text, _normalize_edits(edits or [], len(text))))
        for tree, text, edits in zip(trees, texts, chunk["edits"].to_pylist())
    ]
    edits = [[region.edit for region in regions] for regions in affected_regions]
    replacements = pa.array(
        [edit.text for doc_edits in edits for edit in doc_edits], pa.string()
    )
    region_sums = _cumulative_counts(encoder, replacements)
    trees = [
        _update_tree(tree, regions, list(islice(region_sums, len(regions))))
        for tree, regions in zip(trees, affected_regions)
    ]
    n_chars_encoded = [sum(len(edit.text) for edit in doc_edits) for doc_edits in edits]
    return (
        _build_indexed_batch(
            chunk["doc_id"], pa.array(map(spliced, texts, edits), pa.string()), trees
        )
        .append_column("n_tokens_before", pa.array(n_tokens_before))
        .append_column("n_chars_encoded", pa.array(n_chars_encoded))
    )


def _normalize_edits(raw_edits: Sequence[dict | None], n_chars: int) -> Iterator[Edit]:
    edits = [
        Edit(edit["start"], max(edit["start"], edit["end"] or 0), edit["text"] or "")
        for edit in raw_edits
        if edit and edit["start"] is not None
    ]
    end = 0
    for edit in sorted(edits):
        start = min(max(edit.start, end), n_chars)
        end = min(max(edit.end, start), n_chars)
        yield Edit(start, end, edit.text)


def _cumulative_counts(encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Return, for each text, prefix sums of (characters, tokens) at every pre-token boundary."""
    words = pre_tokenize(texts)
    n_chars = pc.utf8_length(words.flatten().view(pa.string()))
    n_tokens = encoder.ids_of_words(words.flatten()).value_lengths()
    prefix_sums = np.column_stack(
        [
            lengths_to_offsets(n_chars.to_numpy()),
            lengths_to_offsets(n_tokens.to_numpy()),
        ]
    )
    offsets = list_offsets(words).tolist()
    return (prefix_sums[start : end + 1] for start, end in zip(offsets, offsets[1:]))


def _build_leaves(prefix_sums: np.ndarray, n_leaves: int | None = None) -> np.ndarray:
    """Distribute pre-tokens evenly across leaves, by default `LEAF_WORDS` per leaf."""
    n_words = len(prefix_sums) - 1
    n_leaves = n_leaves or max(1, -(-n_words // LEAF_WORDS))
    boundary_sums = prefix_sums[np.arange(n_leaves + 1) * n_words // n_leaves]
    return boundary_sums[1:] - boundary_sums[:-1]


def _update_tree(
    tree: CountTree, regions: Sequence[Region], region_sums: Sequence[np.ndarray]
) -> CountTree:
    """Update each region's leaves in place, rebuilding the tree only if a region overflows them."""
    parts, copied_until = [], 0
    for (leaves, _), prefix_sums in zip(regions, region_sums):
        if len(prefix_sums) - 1 <= MAX_LEAF_WORDS * len(leaves):
            tree.assign(leaves.start, _build_leaves(prefix_sums, len(leaves)))
        else:
            parts += [
                tree.leaves[copied_until : leaves.start],
                _build_leaves(prefix_sums),
            ]
            copied_until = leaves.stop
    if not parts:
        return tree
    new_leaves = np.concatenate([*parts, tree.leaves[copied_until:]])
    return CountTree.over(new_leaves[new_leaves.any(axis=1)])


def _build_indexed_batch(
    doc_ids: pa.Array, texts: pa.Array, trees: list[CountTree]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": texts,
            "tree": [tree.to_bytes() for tree in trees],
            "n_tokens": [tree.n_tokens for tree in trees],
        }
    )
