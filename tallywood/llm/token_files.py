"""Write a corpus as binary files of token ids, and read it back.

The output folder contains `files`, in the `token_file` format, and a Parquet `manifest` with one
row per file: its name, its doc_id range and its global token offset. The manifest is written last,
so a folder without one is incomplete.

Documents are sorted by ascending doc_id, with nulls last and ties broken by text hash. Duplicate
rows are all stored. A null or empty text is encoded as just the end id. Other columns are ignored,
and empty input gives a folder that reads back empty.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallywood.llm.arrays import binaries, bounded_slices, flat_bytes, lists
from tallywood.llm.documents import select_keyed_texts
from tallywood.llm.tasks import CHUNK_BYTES, release_memory, text_chunks, workspace
from tallywood.llm.token_file import (
    HEADER_BYTES,
    Header,
    TokenFile,
    serialize_token_file,
)
from tallywood.llm.tokenizing import Vocabulary, append_end_id
from tallywood.operators.joins import lookup_join, measure_table
from tallywood.operators.ranking import running_totals
from tallywood.storage import join_path, escape_glob

MAX_FILE_BYTES = 32 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Tokenize each text, append `end_id` and write the result to `folder`, which must be new.

    Documents never span files. A file holds at most `max_bytes` of ids, or one oversized document.
    """
    spark = docs.sparkSession
    encoders = vocabulary.encoders(spark)
    id_type = vocabulary.id_type(end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            ids, offsets = append_end_id(encoders.get().encode(chunk["text"]), end_id)
            packed_ids = binaries(ids.astype(id_type), offsets)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": packed_ids})

    def serialize_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for part, documents in enumerate(
            _rebatch_by_file(encode_batches(batches), max_bytes)
        ):
            data, offsets = flat_bytes(documents["ids"])
            doc_ids = documents["doc_id"].drop_null().to_numpy()
            ids = data.view(id_type)
            boundaries = offsets // id_type.itemsize
            yield pa.record_batch(
                {
                    "content": [
                        serialize_token_file(
                            partition_id, part, ids, boundaries, doc_ids
                        )
                    ]
                }
            )

    texts = select_keyed_texts(docs)
    sorted_texts = texts.orderBy(texts.doc_id.asc_nulls_last(), "variant")
    with workspace(spark) as scratch:
        # The text writer emits a row's bytes unchanged and appends a newline. With one row per
        # file, it can write binary files to any file system and commit them safely under retries.
        contents = sorted_texts.mapInArrow(
            serialize_files, "content binary"
        ).selectExpr("string(content)")
        contents.write.option("maxRecordsPerFile", 1).text(
            join_path(folder, "files"), "none"
        )
        headers = scratch.table(_parse_headers(_read_binary_files(spark, folder)))
        _build_manifest(headers).write.parquet(join_path(folder, "manifest"))


def _rebatch_by_file(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup encoded documents into one batch per file."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(part["ids"].nbytes for part in buffered) > max_bytes:
            documents = pa.concat_batches(buffered)
            *full_slices, remainder = bounded_slices(
                np.diff(flat_bytes(documents["ids"])[1]), max_bytes
            )
            yield from (documents[row_slice] for row_slice in full_slices)
            buffered = [documents[remainder]]
    if buffered:
        yield pa.concat_batches(buffered)


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(
        escape_glob(join_path(folder, "files"))
    )
    return files.filter("length > 0").selectExpr(
        "_metadata.file_name AS file", "content"
    )


def _parse_headers(files: DataFrame) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = [
                Header.read(raw_header)._asdict()
                for raw_header in batch["head"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(headers).append_column(
                "file", batch["file"]
            )

    raw_headers = files.selectExpr(
        "file", f"substring(content, 1, {HEADER_BYTES}) AS head"
    )
    fields = [f"{name} bigint" for name in Header._fields]
    return raw_headers.mapInArrow(parse_batches, ", ".join([*fields, "file string"]))


def _build_manifest(headers: DataFrame) -> DataFrame:
    return running_totals(
        headers, [], ["task", "part"], {"end": "n_tokens"}
    ).selectExpr(
        "file",
        "first_doc_id",
        "last_doc_id",
        "n_documents",
        "n_tokens",
        "end - n_tokens AS start",
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: file, first_doc_id, last_doc_id, n_documents, n_tokens and start."""
    return spark.read.parquet(escape_glob(join_path(folder, "manifest")))


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return each document's doc_id, `start` (its global token offset) and `ids`.

    The ids are an array or, with `as_bytes`, packed little-endian unsigned 32-bit integers.
    """

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                yield from _iter_document_batches(
                    TokenFile(content.as_buffer()), start, as_bytes
                )
                release_memory()

    file_offsets = measure_table(read_manifest(spark, folder).select("file", "start"))
    return lookup_join(
        _read_binary_files(spark, folder), file_offsets, ["file"], "inner"
    ).mapInArrow(
        read_documents,
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}",
    )


def _iter_document_batches(
    file: TokenFile, file_start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    boundaries = file.boundaries.select(np.arange(len(file) + 1)).view(np.int64)
    for row_slice in bounded_slices(np.diff(boundaries), CHUNK_BYTES // 4):
        offsets = boundaries[row_slice.start : row_slice.stop + 1]
        ids = file.ids[offsets[0] : offsets[-1]].astype("<i4")
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    file.doc_ids(np.arange(row_slice.start, row_slice.stop))
                ),
                "start": file_start + offsets[:-1],
                "ids": (binaries if as_bytes else lists)(ids, offsets - offsets[0]),
            }
        )
