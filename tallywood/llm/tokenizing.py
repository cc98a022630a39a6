"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallywood.llm.arrays import flat_bytes, list_offsets, lists
from tallywood.llm.tasks import WorkerSingleton
from tallywood.llm.words import Memo, pre_tokenize, regrouped

# A plain word has leading but no trailing whitespace, so it is safe to put between two separators.
_WORD_SEPARATOR = " ^"
_PLAIN_WORD_PATTERN = r"^[ \n][^^]*[^^\pZ\pC]$"
_WORDS_PER_STRING = 64

_PROBE_TEXT = "It's  12 o'clock, isn't it?\n\n  Ça\xa0 va \t très bien. \n"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A batch encoder that matches the library exactly but tokenizes each distinct word once."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self._divider_ids,) = self.library_ids([_WORD_SEPARATOR])
        self.ids_of_words = Memo(self._ids_of_new_words)

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        """Encode texts directly with the library, without adding special tokens."""
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = pre_tokenize(texts)
        return regrouped(self.ids_of_words(words.flatten()), words)

    def _ids_of_new_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(False)
        ids = [
            self._in_strings(words.filter(is_plain)),
            self._singly(words.filter(~is_plain)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _singly(self, words: pa.Array) -> pa.ListArray:
        return pa.array(self.library_ids(words.to_pylist()), pa.list_(pa.int32()))

    def _in_strings(self, words: pa.Array) -> pa.ListArray:
        """Encode words concatenated with a separator after each, much faster than one at a time."""
        word_groups = batched(words.to_numpy(False), _WORDS_PER_STRING)
        encoded = self.library_ids(
            [_WORD_SEPARATOR.join([*group, ""]) for group in word_groups]
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        separators = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(separators) != len(words):
            return self._singly(words)
        return lists(
            np.delete(ids, separators), np.append(0, separators - np.arange(len(words)))
        )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is read once and broadcast, so executors don't need the file."""

    definition: str
    size: int

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer JSON file, rejecting tokenizers whose tokens cross word boundaries."""
        definition = Path(path).read_text(encoding="utf-8")
        encoder = Encoder(definition)
        words = (
            pre_tokenize(pa.array([_PROBE_TEXT]))
            .flatten()
            .view(pa.string())
            .to_pylist()
        )
        text_ids, *ids_per_word = encoder.library_ids([_PROBE_TEXT, *words])
        if text_ids != [*chain.from_iterable(ids_per_word)]:
            raise ValueError(
                f"The tokenizer in {path} doesn't encode words independently"
            )
        return cls(definition, encoder.tokenizer.get_vocab_size())

    def encoders(self, spark: SparkSession) -> WorkerSingleton:
        """Return a per-worker `Encoder` singleton."""
        return WorkerSingleton(spark, Encoder, self.definition)

    def id_type(self, end_id: int) -> np.dtype:
        """Return the narrowest storage dtype that fits every token id, including `end_id`."""
        if not 0 <= end_id < 1 << 31:
            raise ValueError(f"{end_id} is not a token id")
        return np.dtype("<u2" if max(self.size - 1, end_id) < 1 << 16 else "<u4")


def append_end_id(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each text's ids, and return the flattened ids and per-text offsets."""
    offsets = list_offsets(ids)
    terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
    return terminated_ids, offsets + np.arange(len(offsets))


def unpack_ids(column: str, id_type: np.dtype) -> Column:
    """Convert a binary column of packed token ids to an array of integers."""

    @F.arrow_udf("array<int>")
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in batches:
            data, offsets = flat_bytes(packed_ids)
            yield lists(
                data.view(id_type).astype(np.int32), offsets // id_type.itemsize
            )

    return unpack(column)
