"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa

SYLLABLES = "ka lo mi nu pe ra si to vu ze é ß ñ".split()

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "variant spans lines number class_id ids start removed other_2 a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and\ttabs\r\nand lines \n",
    "It's 12,345 o'clock, isn't it?! <|endoftext|> <s> </s> <unk> <0x41>",
    "\N{LOWER ONE EIGHTH BLOCK}marks \N{LOWER ONE EIGHTH BLOCK} in the text",
    "ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x ǅ",
    "no\xa0 break\N{IDEOGRAPHIC SPACE} \x85 \N{LINE SEPARATOR}\n\x1c x\x00y \x00",
    "日本語のテキスト \U0001f9a9\U0001f9a9 \N{REPLACEMENT CHARACTER} \U0010ffff",
    " " * 70 + "indent" + " " * 17,
    "a" * 3000,
    "-=" * 700,
]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(n)]


def random_prose(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    """Replace, insert or delete a few words."""
    parts = text.split(" ")
    for _ in range(n_changes):
        index = rng.randrange(len(parts) + 1)
        parts[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(parts)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with unusual or very long texts, null, extreme or reused IDs, and duplicates."""
    rng = random.Random(1)
    first_text = random_prose(rng, 40)
    second_text = random_prose(rng, 40)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), first_text),
        (2**63 - 1, first_text),
        (50, random_prose(rng, 30_000)),
        (60, second_text),
        (60, second_text),
        (60, random_prose(rng, 30)),
        (61, second_text),
        (None, second_text),
        (None, second_text),
        (None, None),
    ]


def make_documents_df(spark, rows, n_partitions: int = 3):
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )
    return spark.createDataFrame(table).coalesce(n_partitions)


def to_multiset(rows) -> Counter:
    """Count rows for order-insensitive comparison, converting nested lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, rows))


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its component by merging labels along every edge."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
