"""Remove near-duplicate lines using an exact set-similarity join.

Each line is treated as a set of lowercased, whitespace-delimited words. A line is removed if its
Jaccard similarity to any earlier input line reaches the threshold, even if that line is also
removed. Lines are ordered by doc_id, then by line number. Blank lines are kept.

Candidate generation shuffles only the prefixes from `line_prefixes`, and candidates are then
verified against their text. A first pass checks a few candidates per line, which resolves large
duplicate clusters in linear time. A second pass checks all remaining candidates of unresolved lines.

Null text is treated as empty. Rows without an ID are left unchanged and never cause removals.
Different texts with the same ID are ordered by hash, and duplicate rows get the same result. Very
long texts and lines are compared in full, using memory linear in their length. Other columns are
ignored or passed through, and empty input produces an empty result.
"""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywood.frames import aggregate, with_columns_evaluated_once
from tallywood.llm.documents import (
    ROW_KEY,
    join_to_texts,
    select_texts_with_id,
    select_keyed_texts,
    transform_texts,
)
from tallywood.llm.line_candidates import FINDINGS_SCHEMA, CandidateSearch
from tallywood.llm.line_prefixes import Jaccard, frequency_levels, prefix_entries
from tallywood.llm.shards import (
    PACKET_SCHEMA,
    Batches,
    Crowds,
    apply_per_shard,
    shard_count,
)
from tallywood.llm.tasks import text_chunks, workspace
from tallywood.llm.words import iter_word_sets
from tallywood.operators.joins import salted_join
from tallywood.storage import Scratch, stage_as_parquet

ENTRIES_PER_SHARD = 300_000
QUICK_HITS = 2

_LINES = r"split(text, '\n')"
_KEPT_NUMBERS = "array_except(sequence(0, size(lines) - 1), removed)"
_KEPT_TEXT = rf"array_join(transform({_KEPT_NUMBERS}, number -> lines[number]), '\n')"


def find_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return doc_id, `n_lines`, the zero-based `removed` line numbers, and the remaining `text`."""
    return _apply_removals(
        select_keyed_texts(docs), _find_removals(docs, threshold)
    ).selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "coalesce(removed, array()) AS removed",
        "text",
    )


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from `docs`, dropping documents that become blank as a result."""
    removals = _find_removals(docs, threshold)
    has_content = r"removed IS NULL OR text RLIKE '\\S'"
    return transform_texts(
        docs, lambda df: _apply_removals(df, removals).where(has_content)
    )


def _apply_removals(df: DataFrame, removals: DataFrame) -> DataFrame:
    with_lines = with_columns_evaluated_once(
        join_to_texts(df, removals, "left"), lines=_LINES
    )
    return with_lines.withColumn(
        "text", F.expr(f"IF(removed IS NULL, text, {_KEPT_TEXT})")
    )


def _find_removals(docs: DataFrame, threshold: float) -> DataFrame:
    """Materialize the doc_id, variant and line numbers to remove for each affected document."""
    spark = docs.sparkSession
    jaccard = Jaccard.at_least(threshold)
    texts = select_texts_with_id(docs)
    with workspace(spark) as scratch:
        level_table, n_words = frequency_levels(texts)
        broadcast_levels = spark.sparkContext.broadcast(level_table)

        def build_entries(chunk: pa.RecordBatch):
            return prefix_entries(chunk, broadcast_levels.value, jaccard)

        hot_keys = Crowds.find(
            texts, lambda chunk: (entries["word"] for entries in build_entries(chunk))
        )
        n_entries = int(n_words * (1.05 - threshold))
        n_shards = shard_count(spark, n_entries, ENTRIES_PER_SHARD)
        quick_search = CandidateSearch(jaccard, hot_keys, n_shards, QUICK_HITS)

        def pack_entries(batches: Batches) -> Batches:
            for chunk in text_chunks(batches):
                yield from map(quick_search.sent, build_entries(chunk))

        findings = scratch.table(
            _search_shards(texts.mapInArrow(pack_entries, PACKET_SCHEMA), quick_search)
        )
        matched = _verify_matches(findings, texts, jaccard, scratch)
        unresolved = scratch.table(
            findings.where("kind = 'open'").join(matched, "line", "anti")
        )
        if not unresolved.isEmpty():
            full_findings = scratch.table(
                _run_full_search(
                    findings, unresolved, replace(quick_search, max_hits=None)
                )
            )
            matched = matched.union(
                _verify_matches(full_findings, texts, jaccard, scratch)
            )
        removed_expr = "array_sort(collect_set(line_no)) AS removed"
        return stage_as_parquet(
            aggregate(matched.select("line.*"), ROW_KEY, removed_expr)
        )


def _search_shards(entries: DataFrame, search: CandidateSearch) -> DataFrame:
    return apply_per_shard(
        entries,
        search.n_shards,
        search.findings,
        from_arrow_schema(FINDINGS_SCHEMA).toDDL(),
    )


def _run_full_search(
    findings: DataFrame, unresolved: DataFrame, search: CandidateSearch
) -> DataFrame:
    """Return all hits for unresolved lines. Long lines may need hits from both passes to qualify."""
    build_side = findings.where("kind IN ('open', 'rest')").selectExpr(
        "entry", "false AS is_probe"
    )
    entries = build_side.union(unresolved.selectExpr("entry", "true AS is_probe"))
    first_pass_hits = findings.where("kind = 'hit'").join(unresolved, "line", "semi")
    return _search_shards(
        entries.mapInArrow(search.sent_again, PACKET_SCHEMA), search
    ).unionByName(first_pass_hits)


def _verify_matches(
    findings: DataFrame, texts: DataFrame, jaccard: Jaccard, scratch: Scratch
) -> DataFrame:
    """Return lines with a duplicate word set or a candidate that meets the Jaccard threshold."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            word_set_pairs = zip(
                iter_word_sets(batch["words"]), iter_word_sets(batch["earlier_words"])
            )
            is_similar = [
                len(a & b) >= jaccard.overlap(len(a), len(b)) for a, b in word_set_pairs
            ]
            yield batch.select(["line"]).filter(pa.array(is_similar, pa.bool_()))

    pairs = scratch.table(_candidate_pairs(findings))
    line_texts = scratch.table(_lookup_line_texts(pairs, texts))
    with_earlier_text = salted_join(
        pairs, line_texts.toDF("earlier", "earlier_words"), ["earlier"], "inner"
    )
    with_both_texts = salted_join(with_earlier_text, line_texts, ["line"], "inner")
    duplicates = findings.where("kind = 'copy'").select("line")
    return scratch.table(
        with_both_texts.mapInArrow(verify_pairs, duplicates.schema).union(duplicates)
    )


def _candidate_pairs(findings: DataFrame) -> DataFrame:
    """Return pairs that share enough prefix words, plus the best `guess` pair for each line."""
    hits = findings.where("kind IN ('hit', 'guess')")
    return (
        aggregate(
            hits.selectExpr("*", "IF(kind = 'hit', earlier, NULL) AS listed"),
            ["line", "listed"],
            "max_by(earlier, slack) AS earlier",
            "count(*) >= max(hits_needed) AS has_enough",
        )
        .where("listed IS NULL OR has_enough")
        .select("line", "earlier")
    )


def _lookup_line_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each `line` referenced by a pair, with its text in the `words` column."""
    line_refs = pairs.selectExpr("inline(array(line, earlier))")
    line_numbers = aggregate(line_refs, ROW_KEY, "collect_set(line_no) AS numbers")
    lines_expr = (
        "transform(numbers, n -> named_struct('line_no', n, 'words', lines[n]))"
    )
    return (
        with_columns_evaluated_once(join_to_texts(texts, line_numbers), lines=_LINES)
        .selectExpr(*ROW_KEY, f"inline({lines_expr})")
        .selectExpr("struct(doc_id, variant, line_no) AS line", "words")
    )
