"""Exact substring deduplication: remove passages that already occur in an earlier document.

A byte is removed if it lies in a window of `min_bytes` UTF-8 bytes that also occurs in a document
with a smaller doc_id. Windows are matched against the original input and never span documents, so
the first occurrence of a passage is kept, as is a passage repeated only within one document.

A suffix array of the whole corpus would be many times its size, and most of it would yield no
matches. Instead it is built in shards, and only where a match is possible:

1. Later duplicates of entire texts are removed up front.
2. Counting `anchors` identifies candidate regions that may occur in another text.
3. Their suffixes are sharded by anchor and sorted. `previous_factors` then gives each suffix's
   longest match in an earlier document.

Null texts are treated as empty. Rows with a null id are unchanged and cause no removals. Rows that
share an id are not deduplicated against each other, and duplicate rows get the same result. Very
long texts are scanned in bounded segments, and periodic texts shuffle almost no data. Other columns
are ignored or passed through, and empty input gives an empty result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallywood.frames import only_row
from tallywood.llm.anchors import MIN_WINDOW_BYTES, anchor_runs, max_run_length
from tallywood.llm.arrays import flat_bytes, is_run_start
from tallywood.llm.documents import (
    ROW_KEY,
    TEXT_DIGEST,
    join_to_texts,
    select_texts_with_id,
    select_keyed_texts,
    transform_texts,
    with_first_id,
)
from tallywood.llm.repeat_search import SPANS_TYPE, SharedAnchorSearch, RepeatSearch
from tallywood.llm.shards import (
    MAX_RECORDS_PER_KEY,
    PACKET_SCHEMA,
    Crowds,
    apply_per_shard,
    shard_count,
)
from tallywood.llm.tasks import workspace
from tallywood.storage import stage_as_parquet

ANCHORS_PER_SHARD = 1_000_000
SUFFIXES_PER_SHARD = 400_000
SPANS_PER_SHARD = 500_000


def find_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return doc_id, `n_bytes`, the maximal removed byte `spans` and the remaining bytes `kept`."""
    with_spans = join_to_texts(
        select_keyed_texts(docs), _spans(docs, min_bytes), "left"
    )
    return with_spans.select(
        "doc_id",
        F.expr("bigint(octet_length(text)) AS n_bytes"),
        F.expr("coalesce(spans, array()) AS spans"),
        _make_span_remover(b"".join, pa.binary())("text", "spans").alias("kept"),
    )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove duplicate spans from `docs`, dropping documents that are reduced to whitespace.

    A character that partly overlaps a span is removed entirely, so the texts remain valid UTF-8.
    """
    spans = _spans(docs, min_bytes)

    def decode_and_join(segments: list[bytes]) -> str:
        return "".join(segment.decode(errors="ignore") for segment in segments)

    def remove_spans(df: DataFrame) -> DataFrame:
        # Mark the UDF nondeterministic so Catalyst doesn't evaluate it again for the filter.
        text = _make_span_remover(decode_and_join, pa.string()).asNondeterministic()(
            "text", "spans"
        )
        deduplicated = join_to_texts(df, spans, "left").withColumn("text", text)
        return deduplicated.where(r"spans IS NULL OR text RLIKE '\\S'")

    return transform_texts(docs, remove_spans)


def _spans(docs: DataFrame, window: int) -> DataFrame:
    """Materialize the doc_id, variant and spans of each document that has bytes to remove."""
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"Passages must have at least {MIN_WINDOW_BYTES} bytes")
    texts = select_texts_with_id(docs).where(f"octet_length(text) >= {window}")
    texts = texts.selectExpr("*", "xxhash64(text) AS content")
    with workspace(docs.sparkSession) as scratch:
        digests = texts.selectExpr(
            *ROW_KEY, "content", "octet_length(text) AS n", TEXT_DIGEST
        )
        metadata = with_first_id(digests.distinct(), scratch)
        hot_keys = Crowds.find(texts, lambda chunk: _anchors_per_text(chunk, window))
        (n_bytes,) = only_row(metadata, "coalesce(sum(n), 0)")
        shared_anchors = scratch.table(
            _shared_anchors(texts, n_bytes, window, hot_keys)
        )
        originals = metadata.where("doc_id = first_id").join(
            shared_anchors, "content", "left"
        )
        doc_anchors = scratch.table(
            originals.selectExpr(*ROW_KEY, "coalesce(shared, X'') AS shared")
        )
        passage_spans = _matched_spans(
            texts.drop("content"), doc_anchors, window, hot_keys
        )
        full_span_expr = "array(named_struct('start', 0, 'end', n)) AS spans"
        duplicate_docs = metadata.where("doc_id > first_id").selectExpr(
            *ROW_KEY, full_span_expr
        )
        return stage_as_parquet(passage_spans.unionByName(duplicate_docs))


def _anchors_per_text(chunk: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    for runs in anchor_runs(*flat_bytes(chunk["text"]), window):
        yield runs.anchor[is_run_start(runs.anchor, runs.row)]


def _shared_anchors(
    texts: DataFrame, n_bytes: int, window: int, hot_keys: Crowds
) -> DataFrame:
    n_anchors = 2 * n_bytes // (max_run_length(window) + 1)
    n_shards = shard_count(texts.sparkSession, n_anchors, ANCHORS_PER_SHARD)
    search = SharedAnchorSearch(window, hot_keys, n_shards)
    occurrences = texts.select("content", "text").mapInArrow(
        search.sightings, PACKET_SCHEMA
    )
    shared_anchors = apply_per_shard(
        occurrences, n_shards, search.shared, PACKET_SCHEMA
    )
    return apply_per_shard(
        shared_anchors, n_shards, search.by_text, "content bigint, shared binary"
    )


def _matched_spans(
    texts: DataFrame, doc_anchors: DataFrame, window: int, hot_keys: Crowds
) -> DataFrame:
    spark = texts.sparkSession
    (n_contexts,) = only_row(doc_anchors, "coalesce(sum(length(shared)) DIV 4, 0)")
    n_contexts += int(hot_keys.n_parts.sum()) * MAX_RECORDS_PER_KEY
    n_shards = shard_count(
        spark, n_contexts * (max_run_length(window) + 1) // 2, SUFFIXES_PER_SHARD
    )
    search = RepeatSearch(
        window, hot_keys, n_shards, shard_count(spark, n_contexts, SPANS_PER_SHARD)
    )
    contexts = join_to_texts(texts, doc_anchors).mapInArrow(
        search.contexts, PACKET_SCHEMA
    )
    spans = apply_per_shard(contexts, n_shards, search.matches, PACKET_SCHEMA)
    schema = f"doc_id bigint, variant int, spans {SPANS_TYPE}"
    return apply_per_shard(spans, search.n_span_shards, search.by_document, schema)


def _make_span_remover(
    join: Callable[[list[bytes]], bytes | str], result_type: pa.DataType
) -> Callable:
    """Build a UDF over the text and spans columns that joins the segments outside the spans."""

    def remove_spans(
        text: bytes | None, spans: list[dict] | None
    ) -> bytes | str | None:
        bounds = [
            0,
            *(pos for span in spans or [] for pos in (span["start"], span["end"])),
            None,
        ]
        return text and join(
            [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        )

    @F.arrow_udf(from_arrow_type(result_type))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(map(remove_spans, text_bytes, spans.to_pylist()), result_type)

    return remove_spans_udf
