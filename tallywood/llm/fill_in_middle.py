"""Fill-in-the-middle (FIM): move each document's middle to its end so a model learns infilling.

Each text is split at two line or character boundaries and written in one of three formats:

    plain   the unchanged text
    psm     <P>prefix<S>suffix<M>middle
    spm     <S>suffix<P>prefix<M>middle

The split points and format are derived from a hash of the seed and doc_id, so results are
deterministic across runs and task retries. No shuffle is needed, and `displacement` processes a
whole batch at once.

Null text is treated as empty. A text stays plain if it is empty, contains a sentinel (which would
make the output ambiguous), or has a null doc_id. Duplicate rows get the same result, and equal
split points produce an empty middle. A very long text gets its own batch, which uses about twelve
times its size in memory. Other columns are ignored, and empty input produces an empty result.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022).
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallywood.functions.sql import constant_array, literal
from tallywood.llm.arrays import binaries, flat_bytes, lengths_to_offsets
from tallywood.llm.displacement import FORMS, PLAIN, invert_fim_format, apply_fim_format
from tallywood.llm.documents import select_texts
from tallywood.llm.shards import Batches
from tallywood.llm.tasks import text_chunks

UNITS = ("line", "character")

_TRANSFORMED_SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting texts and sampling their FIM format.

    Attributes:
        seed: Random seed. Change it to get different split points, e.g. for another epoch.
        percent: Percentage of texts to transform.
        spm_percent: Percentage of transformed texts that use the suffix-first (spm) format.
        unit: Split granularity: "line" (including its line feed) or "character".
        sentinels: Tokens that mark the start of the prefix, middle and suffix.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    unit: str = "line"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"Unknown unit {self.unit!r}; use one of {UNITS}")
        is_substring = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        can_overlap = any(
            right.startswith(left[i:])
            for left, right in product(self.sentinels, repeat=2)
            for i in range(1, len(left))
        )
        if is_substring or can_overlap:
            raise ValueError(
                "Sentinels that can overlap could not be found again in an output"
            )

    @property
    def marks(self) -> list[bytes]:
        """The sentinels encoded as UTF-8."""
        return [sentinel.encode() for sentinel in self.sentinels]


def transform(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return doc_id, `n` (unit count), `form`, `prefix_chars`, `middle_chars` and the FIM `output`.

    Both lengths are in code points and are null for the plain format.
    """

    def transform_batches(batches: Batches) -> Batches:
        return (_transform_chunk(chunk, config) for chunk in text_chunks(batches))

    return _with_draws(docs, config).mapInArrow(transform_batches, _TRANSFORMED_SCHEMA)


def restore(
    transformed: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return doc_id and the original `text`, which is null if `output` doesn't match `form`."""

    def restore_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            texts = invert_fim_format(
                chunk["text"], _form_indices(chunk["form"]), config.marks
            )
            valid_texts = pc.if_else(chunk["is_known"], texts, None)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "text": valid_texts})

    is_valid = f"output IS NOT NULL AND array_contains({constant_array(FORMS, 'string')}, form)"
    outputs = transformed.selectExpr(
        "CAST(doc_id AS bigint)",
        "coalesce(output, '') AS text",
        "form",
        f"{is_valid} AS is_known",
    )
    return outputs.mapInArrow(restore_batches, "doc_id bigint, text string")


def round_trip(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply `transform` and, in the same pass, add text `restored` from only output and form."""

    def round_trip_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            batch = _transform_chunk(chunk, config)
            texts = invert_fim_format(
                batch["output"], _form_indices(batch["form"]), config.marks
            )
            yield batch.append_column("restored", texts)

    return _with_draws(docs, config).mapInArrow(
        round_trip_batches, f"{_TRANSFORMED_SCHEMA}, restored string"
    )


def _with_draws(docs: DataFrame, config: InfillingConfig) -> DataFrame:
    """Return the texts with their `form` and two pseudo-random 32-bit `draws` for split points."""
    digest = f"sha2(concat('{config.seed}:', doc_id), 256) AS digest"
    split_draw_1, split_draw_2, fim_draw, spm_draw = (
        f"coalesce(bigint(conv(substr(digest, {pos}, 8), 16, 10)), 0)"
        for pos in (1, 9, 17, 25)
    )
    has_sentinel = " OR ".join(
        f"contains(text, {literal(token)})" for token in config.sentinels
    )
    form = f"""CASE
        WHEN doc_id IS NULL OR text = '' OR {fim_draw} % 100 >= {config.percent} OR {has_sentinel}
            THEN 'plain'
        WHEN {spm_draw} % 100 < {config.spm_percent} THEN 'spm'
        ELSE 'psm'
    END"""
    hashed = select_texts(docs).selectExpr("*", digest)
    return hashed.selectExpr(
        "doc_id",
        "text",
        f"{form} AS form",
        f"array({split_draw_1}, {split_draw_2}) AS draws",
    )


def _form_indices(forms: pa.Array) -> np.ndarray:
    return pc.index_in(forms, pa.array(FORMS, forms.type)).fill_null(PLAIN).to_numpy()


def _transform_chunk(chunk: pa.RecordBatch, config: InfillingConfig) -> pa.RecordBatch:
    (data, offsets), forms = flat_bytes(chunk["text"]), _form_indices(chunk["form"])
    boundaries = _unit_boundaries(data, offsets, config.unit)
    unit_offsets = np.searchsorted(boundaries, offsets)
    n_units = np.diff(unit_offsets)
    draws = chunk["draws"].flatten().to_numpy().reshape(-1, 2)
    split_points = boundaries[
        unit_offsets[:-1, None] + np.sort(draws % (n_units[:, None] + 1))
    ]
    lengths = np.diff(np.column_stack([offsets[:-1], split_points, offsets[1:]]))
    segments = binaries(data, lengths_to_offsets(lengths.ravel())).view(pa.string())
    n_chars = pc.utf8_length(segments).to_numpy().astype(np.int64).reshape(-1, 3)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n": n_units,
            "form": chunk["form"],
            "prefix_chars": pa.array(n_chars[:, 0], mask=forms == PLAIN),
            "middle_chars": pa.array(n_chars[:, 1], mask=forms == PLAIN),
            "output": apply_fim_format(data, lengths, forms, config.marks),
        }
    )


def _unit_boundaries(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Return the byte offsets of all line or character boundaries in a batch."""
    is_boundary = np.zeros(len(data) + 1, bool)
    if unit == "line":
        is_boundary[1:] = data == ord("\n")
    else:
        is_boundary[:-1] = data & 0xC0 != 0x80
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
