"""Shared helpers for the document tables that text operators consume.

Operators read only `doc_id` and `text`, so other columns never cause name collisions. Null text is
treated as empty. Results are joined back on `doc_id` and `variant`, a hash of the text. Rows with
the same id but different text therefore get separate results, while rows that match on both are
treated as one document and all get the same result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywood.frames import aggregate, repartition_if_small
from tallywood.operators.joins import salted_join
from tallywood.storage import Scratch

ROW_KEY = ["doc_id", "variant"]
TEXT_DIGEST = "substring(unhex(sha2(text, 256)), 1, 16) AS digest"

_ID = "CAST(doc_id AS bigint) AS doc_id"
_TEXT = "coalesce(CAST(text AS string), '')"
_VARIANT = f"hash({_TEXT}) AS variant"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, replacing null text with an empty string."""
    return repartition_if_small(docs.selectExpr(_ID, f"{_TEXT} AS text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id, variant and text."""
    return select_texts(docs).selectExpr("doc_id", _VARIANT, "text")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select keyed texts with a non-null doc_id, since rows without one cannot be ordered."""
    return select_keyed_texts(docs.filter("doc_id IS NOT NULL"))


def join_to_texts(
    texts: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join results to texts. Both grow with the corpus, so neither is broadcast."""
    return texts.join(results.hint("merge"), ROW_KEY, how)


def with_first_id(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize `df` with `first_id`, the minimum doc_id with the same `TEXT_DIGEST`."""
    df = scratch.table(df)
    groups = aggregate(
        df, ["digest"], "min(doc_id) AS first_id", "max(doc_id) AS last_id"
    )
    duplicate_groups = scratch.table(
        groups.filter("first_id < last_id").drop("last_id")
    )
    joined = salted_join(df, duplicate_groups.hint("merge"), ["digest"]).drop("digest")
    result = scratch.table(
        joined.withColumn("first_id", F.coalesce("first_id", "doc_id"))
    )
    scratch.release(df, duplicate_groups)
    return result


def transform_texts(
    docs: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `func` to filter rows or replace their `text`, preserving the columns of `docs`.

    `func` receives doc_id, variant and the original text, which may be null. Other columns pass
    through under placeholder names.
    """
    names = [
        name.lower() if name.lower() in ("doc_id", "text") else f"other_{position}"
        for position, name in enumerate(docs.columns)
    ]
    return (
        func(docs.toDF(*names).selectExpr("*", _VARIANT))
        .select(*names)
        .toDF(*docs.columns)
    )
