"""Group the rare spelling variants in a corpus under their more frequent forms.

Two words are neighbors if their edit distance is 1: one code point inserted, deleted or replaced.
`search_scheme` finds all such pairs without any task holding the whole vocabulary. Each word is
sent only to the shards keyed by its two halves, and each shard builds its own index. If too many
words share a half, the other half is split recursively, since one of its halves is also unedited.

Null texts have no words, and null words are ignored. Duplicate rows are all counted, with or
without an id. Ties between equally frequent neighbors go to the first in code point order. Texts
and words are never truncated. Other columns are ignored, and empty input gives an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallywood.frames import aggregate, union_all
from tallywood.functions.sql import literal
from tallywood.llm.documents import select_texts
from tallywood.llm.fm_index import FmIndex
from tallywood.llm.search_scheme import find_one_edit_pairs
from tallywood.llm.shards import Batches, apply_per_shard, shard_count
from tallywood.llm.tasks import workspace
from tallywood.operators.joins import lookup_join, measure_table
from tallywood.storage import Scratch, stage_as_parquet

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

ZONES_PER_SHARD = 100_000
MAX_WORDS_PER_KEY = 20_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIR_SCHEMA = "word string, near string, near_n bigint"


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for word length, word count and the frequency ratio of a form to its variant."""

    min_length: int = 6
    min_count: int = 5
    ratio: float = 5

    def __post_init__(self) -> None:
        if self.ratio <= 1:
            raise ValueError(
                "The ratio must be above 1, or forms could lead in a circle"
            )


def letter_runs(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return doc_id and `word` for each maximal run of `letters`, lowercasing only A to Z."""
    pattern = literal(f"[{letters}]{{{min_length},}}+")
    runs = select_texts(docs).selectExpr(
        "doc_id", f"explode(regexp_extract_all(text, {pattern}, 0))"
    )
    ascii_lower_expr = f"translate(col, '{_CAPITALS}', '{_CAPITALS.lower()}')"
    # `lower` is much faster than `translate`, and equivalent on ASCII input.
    word_expr = f"IF(octet_length(col) = length(col), lower(col), {ascii_lower_expr})"
    return runs.selectExpr("doc_id", f"{word_expr} AS word")


def spelling_variants(
    docs: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Extract the words of a corpus and group them with `group_variants`."""
    return group_variants(letter_runs(docs, config.min_length), config)


def group_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Group the spelling variants in the `word` column, given one row per occurrence.

    Returns each `word` that meets the length and count thresholds, with its `form`, `root`, count
    `n`, neighbor count `n_near` and `form_n`. The form is the most frequent neighbor, or null if it
    is below the frequency ratio. The root is the end of the chain of forms, possibly the word itself.
    """
    long_words = occurrences.select("word").filter(
        f"length(word) >= {config.min_length}"
    )
    frequent_words = aggregate(long_words, ["word"], "count(*) AS n").filter(
        f"n >= {config.min_count}"
    )
    with workspace(occurrences.sparkSession) as scratch:
        counts = scratch.table(frequent_words)
        neighbor_stats = aggregate(
            union_all([counts, find_near_words(counts, scratch)]),
            ["word"],
            "max(n) AS n",
            "count(near) AS n_near",
            "max(near_n) AS best_n",
            "min_by(near, struct(-near_n, near)) FILTER (WHERE near IS NOT NULL) AS best",
        )
        has_form = f"best_n >= {literal(config.ratio)} * n"
        form_exprs = (
            f"IF({has_form}, best, NULL) AS form",
            f"IF({has_form}, best_n, NULL) AS form_n",
        )
        forms = scratch.table(
            neighbor_stats.selectExpr("word", "n", "n_near", *form_exprs)
        )
        with_roots = _with_roots(forms, scratch)
        return stage_as_parquet(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_near_words(counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each `word` in materialized counts `n` with every neighbor `near` and its `near_n`."""
    n_shards = shard_count(counts.sparkSession, 4 * counts.count(), ZONES_PER_SHARD)
    zones = _assign_edit_zones(counts, scratch).selectExpr(
        "*", f"int(pmod(key, {n_shards})) AS shard"
    )
    return apply_per_shard(zones, n_shards, _search_shard, _PAIR_SCHEMA)


def _assign_edit_zones(counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Explode each word into zones [`low`, `high`) that cover every possible edit position.

    Positions refer to the longer word of a pair, whose `size` is this word's length or one more.
    A zone's blocking `key` hashes everything outside the zone, so both words of a pair share it.
    """
    with_sizes = counts.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS size"
    )
    zones = with_sizes.selectExpr("*", "0 AS low", "size AS high")
    final_zones = []
    mid_expr = "int((low + high) DIV 2)"
    split_expr = f"stack(2, low, {mid_expr}, {mid_expr}, high) AS (low, high)"
    key_expr = "xxhash64(size, low, left(word, low), right(word, size - high)) AS key"
    while True:
        zones = (
            zones.selectExpr(*with_sizes.columns, split_expr)
            .filter("low < high")
            .selectExpr("*", key_expr)
        )
        key_counts = aggregate(
            zones.filter("high - low > 1"), ["key"], "count(*) AS crowd"
        )
        hot_keys = measure_table(
            scratch.table(key_counts.filter(f"crowd > {MAX_WORDS_PER_KEY}"))
        )
        if not hot_keys.n_rows:
            return union_all([*final_zones, zones])
        flagged_zones = scratch.table(lookup_join(zones, hot_keys, ["key"]))
        final_zones.append(flagged_zones.filter("crowd IS NULL").drop("crowd"))
        zones = flagged_zones.filter("crowd IS NOT NULL")


def _search_shard(_shard: int, batches: Batches) -> Batches:
    zones = pa.concat_batches(list(batches))
    _, group_ids, group_sizes = np.unique(
        zones["key"], return_inverse=True, return_counts=True
    )
    zones = zones.filter(group_sizes[group_ids] > 1).sort_by("word")
    if not len(zones):
        return
    encoded = zones["word"].dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    counts = zones["n"].take(np.unique(word_ids, return_index=True)[1])
    lengths = pc.utf8_length(words).to_numpy()
    is_query = lengths[word_ids] == zones["size"].to_numpy()
    low, high = (zones[bound].to_numpy()[is_query] for bound in ("low", "high"))
    query_ids, match_ids = find_one_edit_pairs(
        FmIndex(words.to_pylist()), word_ids[is_query], low, high
    )
    is_shorter = lengths[match_ids] < lengths[query_ids]
    left = np.append(query_ids, match_ids[is_shorter])
    right = np.append(match_ids, query_ids[is_shorter])
    yield pa.record_batch(
        {
            "word": words.take(left),
            "near": words.take(right),
            "near_n": counts.take(right),
        }
    )


def _with_roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Propagate roots from forms to their variants, one tree level at a time.

    Counts decrease geometrically, so there are few levels. A root may have any number of
    descendants, but a form's children are limited to its neighbors, so the joins have no hot keys.
    """
    levels = [forms.filter("form IS NULL").selectExpr("*", "word AS root")]
    n_unresolved = forms.filter("form IS NOT NULL").count()
    while n_unresolved:
        parents = levels[-1].filter("n_near > 0").selectExpr("word AS form", "root")
        levels.append(scratch.table(forms.join(parents.hint("merge"), "form")))
        n_unresolved -= levels[-1].count()
    return union_all(levels)
