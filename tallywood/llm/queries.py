"""Predefined `(spark, data_dir)` queries that apply each operator to a whole table.

`data_dir` contains the Parquet tables `documents`, `labels` and `embeddings`. Vocabularies are
loaded from TOKENIZER_DIR. Large outputs are reported as digests, so that results from different
runs or libraries can be compared row by row.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywood.llm import fill_in_middle
from tallywood.llm.arrays import list_offsets
from tallywood.llm.embedding_dedup import near_duplicate_vectors
from tallywood.llm.line_dedup import find_repeated_lines
from tallywood.llm.lm_scoring import LanguageModel
from tallywood.llm.minhash_dedup import near_duplicate_classes
from tallywood.llm.neighbours import nearest_neighbours
from tallywood.llm.packing import pack
from tallywood.llm.sentence_pieces import PieceModel, round_trip
from tallywood.llm.suffix_dedup import find_repeated_passages
from tallywood.llm.token_files import read_token_files, write_token_files
from tallywood.llm.tokenizing import Vocabulary, vocabulary_path
from tallywood.llm.toxicity import ToxicityModel
from tallywood.sources.tables import read_table
from tallywood.storage import new_output_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
STORED_END_ID = 2
PACKED_END_ID = 1
SEQUENCE_TOKENS = 2048

IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 <=> 0"
IS_UNSEEN = "crc32(CAST(doc_id AS string)) % 10 <=> 0"
IS_QUERY = "vec_id % 50 = 0"


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the 20% holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    scored = fit_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model on 90% of the documents, score them all and flag the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = LanguageModel.fit(docs.filter(f"NOT ({IS_UNSEEN})")).score(docs)
    return scored.selectExpr("doc_id", f"{IS_UNSEEN} AS held_out", "* EXCEPT (doc_id)")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and invert fill-in-the-middle; return the split points and digests of both texts."""
    return fill_in_middle.round_trip(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "* EXCEPT (output, restored)",
        "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines; return each text and its removed line numbers."""
    return find_repeated_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed)) AS n_removed",
        "removed AS removed_lines",
        "text",
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the retained representative."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def passage_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return removal counts and a digest of the rest."""
    return find_repeated_passages(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate links and its connected component."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(IS_QUERY))


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    model = PieceModel.load(vocabulary_path(PIECE_MODEL))
    return round_trip(read_table(spark, data_dir, "documents"), model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back and return a checksum per document."""
    token_dir = output_dir or new_output_path(spark, "tokens")
    vocabulary = Vocabulary.load(vocabulary_path(WORD_VOCABULARY))
    write_token_files(
        read_table(spark, data_dir, "documents"), token_dir, vocabulary, STORED_END_ID
    )
    return read_token_files(spark, token_dir, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences; return one row per piece, with its token ids."""
    vocabulary = Vocabulary.load(vocabulary_path(WORD_VOCABULARY))
    return pack(docs, vocabulary, PACKED_END_ID, SEQUENCE_TOKENS)


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus and return each piece's source span, checksum and sequence position."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        _crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _crc32(column: str) -> Column:
    """Compute the CRC-32 of an id array encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            ids, offsets = id_lists.flatten().to_numpy().view("<u4"), list_offsets(
                id_lists
            )
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
            ]
            yield pa.array(checksums, pa.int64())

    return crc32(column)
