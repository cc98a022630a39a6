"""Pack documents into training sequences while limiting padding and document splits.

Only documents longer than a sequence are split, into full-length pieces plus a remainder. All pieces
in the corpus are then bin-packed using best-fit decreasing. Spark counts and ranks the pieces by
length, `best_fit` builds a bounded-size plan from the counts, and each piece's placement is derived
from its rank. The result is independent of partitioning.

Null or empty text produces one piece containing only the end id. Rows with null or duplicate ids are
packed normally. Pieces of equal length are ordered by doc_id. Extra columns are ignored, and empty
input yields empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywood.frames import aggregate, with_columns_evaluated_once
from tallywood.llm.arrays import binaries, parent_indices, concat_ranges
from tallywood.llm.best_fit import PackingPlan, best_fit_decreasing
from tallywood.llm.documents import ROW_KEY, select_keyed_texts
from tallywood.llm.tasks import text_chunks
from tallywood.llm.tokenizing import Vocabulary, unpack_ids, append_end_id
from tallywood.operators.ranking import with_row_index
from tallywood.storage import stage_as_parquet


def pack(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append `end_id` and pack it into sequences of up to `capacity` tokens.

    Returns one row per piece: doc_id, `start` within the document, `length`, the document's
    `doc_tokens`, `sequence_id` (0-based), `offset` within the sequence, and the piece's token `ids`.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for one token")
    pieces = stage_as_parquet(_encode_pieces(docs, vocabulary, end_id, capacity))
    plan = best_fit_decreasing(
        dict(pieces.groupBy("length").count().collect()), capacity
    )
    ranked = with_row_index(
        pieces.select("piece", "length", *ROW_KEY, "start"),
        [F.desc("length"), *ROW_KEY, "start", "piece"],
        "rank",
    )
    return pieces.join(_assign_placements(ranked, plan), "piece").select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        unpack_ids("ids", vocabulary.id_type(end_id)).alias("ids"),
    )


def _encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    encoders = vocabulary.encoders(docs.sparkSession)
    id_type = vocabulary.id_type(end_id)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            ids, offsets = append_end_id(encoders.get().encode(chunk["text"]), end_id)
            doc_tokens = np.diff(offsets)
            n_pieces = -(-doc_tokens // capacity)
            row_idx = parent_indices(n_pieces)
            starts = concat_ranges(0, n_pieces) * capacity
            piece_offsets = np.append(offsets[row_idx] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "variant": chunk["variant"].take(row_idx),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[row_idx],
                    "ids": binaries(ids.astype(id_type), piece_offsets),
                }
            )

    pieces = select_keyed_texts(docs).mapInArrow(
        encode_and_split,
        "doc_id long, variant int, start long, length long, doc_tokens long, ids binary",
    )
    return pieces.selectExpr("*", "monotonically_increasing_id() AS piece")


def _assign_placements(ranked: DataFrame, plan: PackingPlan) -> DataFrame:
    def apply_plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placements = plan.place(
                batch["rank"].to_numpy(), batch["length"].to_numpy()
            )
            yield pa.record_batch(
                [batch["piece"], *placements], ["piece", "sequence_id", "offset"]
            )

    projected = ranked.select("piece", "rank", "length")
    return projected.mapInArrow(apply_plan, "piece long, sequence_id long, offset long")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Assemble the pieces from `pack` into one row per sequence.

    Returns sequence_id, `n_tokens` (excluding padding), the pieces' `doc_ids` and `offsets` for
    attention masks, and `ids`. Sequences are padded to `capacity` unless their length is a power of
    two, in which case they can be batched without padding.
    """
    parts_expr = "array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"
    sequences = with_columns_evaluated_once(
        aggregate(pieces, ["sequence_id"], parts_expr), ids="flatten(parts.ids)"
    )
    pad_length = f"IF(bit_count(size(ids)) = 1, 0, {capacity} - size(ids))"
    return sequences.selectExpr(
        "sequence_id",
        "bigint(size(ids)) AS n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        f"concat(ids, array_repeat({pad_id}, {pad_length})) AS ids",
    )
