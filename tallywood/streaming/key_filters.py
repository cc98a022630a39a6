"""Per-file Bloom filters on keys, built and probed with native Spark expressions.

A filter is an array of 64-bit words in which each key sets a few bits. It has no false negatives
and a false positive rate of about 1 in 40,000.
"""

from pyspark.sql import DataFrame

from tallywood.frames import aggregate
from tallywood.functions.sql import Sql, inline_rows

KEYS_PER_WORD = 2
BITS_SET_PER_KEY = 6

# Limits each filter to 400 KB.
MAX_FILTERED_KEYS = 100_000


def build_bloom_filters(keys: DataFrame) -> DataFrame:
    """Aggregate (`file`, `key`) rows into one (`file`, `words`) Bloom filter row per file.

    Files with more than `MAX_FILTERED_KEYS` keys are skipped.
    """
    file_window = "PARTITION BY file"
    indexed_keys = keys.selectExpr(
        "*",
        f"count(*) OVER ({file_window}) AS n_keys",
        f"row_number() OVER ({file_window} ORDER BY key) DIV {KEYS_PER_WORD} AS own_place",
    ).filter(f"n_keys <= {MAX_FILTERED_KEYS}")
    # Use the row numbers to emit a zero mask at every word index, so the array has no missing words.
    zero_mask = {"place": "own_place", "mask": "0L"}
    masks = indexed_keys.selectExpr(
        "file",
        inline_rows(
            [zero_mask, *_bit_positions("key", f"(n_keys DIV {KEYS_PER_WORD} + 1)")]
        ),
    )
    words = aggregate(masks, ["file", "place"], "bit_or(mask) AS word")
    return aggregate(
        words, ["file"], "sort_array(collect_list(struct(place, word))).word AS words"
    )


def might_contain(words: Sql, key: Sql) -> Sql:
    """Return a SQL predicate that is false only if `key` is definitely not in the Bloom filter.

    `key` must have the same type as the stored keys. A null filter matches every key.
    """
    bit_checks = (
        f"({words}[int({bit['place']})] & {bit['mask']}) != 0"
        for bit in _bit_positions(key, f"size({words})")
    )
    return f"({words} IS NULL OR {' AND '.join(bit_checks)})"


def _bit_positions(key: Sql, n_words: Sql) -> list[dict[str, Sql]]:
    hashes = (f"xxhash64({seed}, {key})" for seed in range(BITS_SET_PER_KEY))
    return [
        {
            "place": f"pmod(shiftright({h}, 6), {n_words})",
            "mask": f"shiftleft(1L, int({h} & 63))",
        }
        for h in hashes
    ]
