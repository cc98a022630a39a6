"""Encoding and decoding with a SentencePiece BPE model.

The `sentencepiece` library is only used to load the model. Tasks encode with `prefix_table` and
decode with a lookup table of surface forms, matching the library exactly. No shuffle is required.

Each input row produces one output row, even if its id is null or duplicated. Null texts and null id
lists are treated as empty. Very long texts are encoded without splitting, in linear time and
memory. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tallywood.llm.arrays import (
    binaries,
    bounded_slices,
    flat_bytes,
    list_offsets,
    lists,
)
from tallywood.llm.documents import select_texts
from tallywood.llm.prefix_table import PrefixTableEncoder
from tallywood.llm.tasks import CHUNK_BYTES, WorkerSingleton, text_chunks
from tallywood.llm.tokenizing import append_end_id
from tallywood.llm.words import Memo, pre_tokenize, regrouped

SPACE_MARK = "▁"

_PROBE_TEXT = " Ｆull-width  ﬁgures:\t1234 \U0001f9a9 internationalisations \n"

# Python escapes each invalid byte as a surrogate; SentencePiece emits a replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class PieceCodec:
    """Encodes and decodes batches of texts. The arguments are the fields of a `PieceModel`."""

    def __init__(
        self, pieces: dict, surfaces: list[bytes], byte_ids: list[int], end_id: int
    ):
        encoder = PrefixTableEncoder(pieces, byte_ids)
        self._ids_of_words = Memo.word_by_word(encoder.encode, pa.list_(pa.int32()))
        self._surfaces = pa.array(surfaces)
        self._is_silent = np.array([not surface for surface in surfaces])
        self._opens_word = np.array([surface.startswith(b" ") for surface in surfaces])
        self._opens_word &= np.isin(
            np.arange(len(surfaces)), [id for id, _ in pieces.values()]
        )
        self._byte_ids = byte_ids
        self._end_id = end_id

    def encode(self, texts: pa.Array, add_eos: bool) -> pa.ListArray:
        """Encode each text as token ids, prepending a space to non-empty texts."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        words = pre_tokenize(prefixed)
        ids = regrouped(self._ids_of_words(words.flatten()), words)
        return lists(*append_end_id(ids, self._end_id)) if add_eos else ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added by encoding."""
        ids = id_lists.flatten().to_numpy()
        offsets = list_offsets(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError(
                f"The model has ids from 0 to {len(self._surfaces) - 1} only"
            )
        is_control = self._is_silent[ids]
        data, byte_offsets = flat_bytes(
            self._surfaces.take(self._with_broken_runs(ids, is_control))
        )
        visible_idx = np.append(np.flatnonzero(~is_control), len(ids))
        first_visible_idx = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        has_prefix = np.append(self._opens_word[ids], False)[first_visible_idx]
        raw_texts = binaries(data, byte_offsets[offsets]).to_pylist()
        texts = [
            _decode_utf8(utf8[start:])
            for utf8, start in zip(raw_texts, has_prefix.tolist())
        ]
        return pa.array(texts, pa.string())

    def _with_broken_runs(self, ids: np.ndarray, is_control: np.ndarray) -> np.ndarray:
        """Invalidate a continuation byte after a control token, which ends the UTF-8 sequence."""
        after_control = 1 + np.flatnonzero(is_control[:-1])
        invalid_idx = after_control[
            np.isin(ids[after_control], self._byte_ids[0x80:0xC0])
        ]
        ids = ids.copy()
        ids[invalid_idx] = self._byte_ids[0xFF]
        return ids


def _decode_utf8(utf8: bytes) -> str:
    try:
        return utf8.decode()
    except UnicodeDecodeError:
        return utf8.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model: each piece's id and score, and the bytes each id decodes to."""

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    end_id: int

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback and no normalisation; raise ValueError for others."""
        processor = SentencePieceProcessor(model_file=str(path))
        pieces, surfaces, byte_ids = {}, [], []
        for token in range(processor.vocab_size()):
            piece = processor.id_to_piece(token).replace(SPACE_MARK, " ")
            if processor.is_byte(token):
                surfaces.append(bytes([len(byte_ids)]))
                byte_ids.append(token)
            elif processor.is_control(token) or processor.is_unknown(token):
                surfaces.append(processor.decode([token]).encode())
            else:
                surfaces.append(piece.encode())
                pieces[piece] = token, processor.get_score(token)
        model = cls(pieces, surfaces, byte_ids, processor.eos_id())
        if not model._is_supported(processor):
            raise ValueError(
                f"{path} is not an unnormalised BPE model with byte fallback"
            )
        return model

    def _is_supported(self, processor: SentencePieceProcessor) -> bool:
        probe_pieces = {
            piece: entry
            for piece, entry in self.pieces.items()
            if piece in " " + _PROBE_TEXT
        }
        return (
            len(self.byte_ids) == 256
            and set("".join(self.pieces)) <= self.pieces.keys()
            and len(pre_tokenize(pa.array(list(self.pieces))).flatten())
            == len(self.pieces)
            and PrefixTableEncoder(probe_pieces, self.byte_ids).encode(
                " " + _PROBE_TEXT
            )
            == processor.encode(_PROBE_TEXT)
        )

    def codecs(self, spark: SparkSession) -> WorkerSingleton:
        """Return a per-worker `PieceCodec` singleton."""
        return WorkerSingleton(
            spark, PieceCodec, self.pieces, self.surfaces, self.byte_ids, self.end_id
        )


def encode(docs: DataFrame, model: PieceModel, add_eos: bool = True) -> DataFrame:
    """Return doc_id and token `ids`, appending the model's EOS id if `add_eos` is set."""
    codecs = model.codecs(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            ids = codecs.get().encode(chunk["text"], add_eos)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    return select_texts(docs).mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return doc_id and the `text` decoded from the `ids` column.

    Null and control ids produce no text. An id outside the vocabulary raises an error.
    """
    codecs = model.codecs(encoded.sparkSession)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(
                batch["ids"].value_lengths().to_numpy(), CHUNK_BYTES // 4
            ):
                text = codecs.get().decode(batch["ids"][rows])
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": text})

    ids_expr = "coalesce(array_compact(CAST(ids AS array<int>)), array()) AS ids"
    return encoded.selectExpr("CAST(doc_id AS bigint)", ids_expr).mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


def round_trip(docs: DataFrame, model: PieceModel, add_eos: bool = True) -> DataFrame:
    """Encode and decode in one pass to validate a tokenizer; return doc_id, `ids` and `decoded`."""
    codecs = model.codecs(docs.sparkSession)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            ids = codecs.get().encode(chunk["text"], add_eos)
            decoded = codecs.get().decode(ids)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids, "decoded": decoded}
            )

    return select_texts(docs).mapInArrow(
        encode_and_decode, "doc_id bigint, ids array<int>, decoded string"
    )
