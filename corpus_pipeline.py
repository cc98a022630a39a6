"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the columns of `docs`, updating `n_chars` when the text is shortened. `sf_dir`
contains the Parquet tables `documents` and `labels`.

Nulls, empty texts and rows without an id pass through the first four stages and are packed like any
other row. The third stage deduplicates repeated rows. Very long texts are not truncated. See each
operator's module for details.

    python corpus_pipeline.py --data tables/ --output corpus/
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywood.llm.line_dedup import remove_repeated_lines
from tallywood.llm.minhash_dedup import remove_near_duplicates
from tallywood.llm.packing import assemble_sequences
from tallywood.llm.queries import SEQUENCE_TOKENS, pack_documents, fit_toxicity_model
from tallywood.llm.suffix_dedup import remove_repeated_passages
from tallywood.llm.tasks import workspace
from tallywood.session import build_session
from tallywood.sources.tables import read_table, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in `sf_dir` and drop documents it predicts as toxic."""
    return fit_toxicity_model(spark, sf_dir).without_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become empty."""
    return _recompute_n_chars(remove_repeated_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Line dedup has already removed the lines that near-duplicates share, so the original texts in
    `sf_dir` are also compared.
    """
    return remove_near_duplicates(docs, uncut=read_table(spark, sf_dir, "documents"))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that become empty."""
    return _recompute_n_chars(remove_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence."""
    return pack_documents(docs)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    dtype = dict(docs.dtypes).get("n_chars")
    if dtype not in ("int", "bigint"):
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(dtype))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", drop_near_duplicates),
    ("suffix_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, keeping each result as Parquet until the next is written."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs, previous_docs = scratch.table(stage(spark, docs, sf_dir)), docs
            scratch.release(previous_docs)
        # Packing materializes its own output, so the result survives workspace cleanup.
        return last_stage(spark, docs, sf_dir)


def write_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str, pad_id: int
) -> DataFrame:
    """Run the pipeline and write the padded training sequences to the `sequences` table."""
    sequences_df = assemble_sequences(run(spark, sf_dir), pad_id, SEQUENCE_TOKENS)
    return write_table(sequences_df, output_dir, "sequences")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of sequences"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="id that fills up a sequence"
    )
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        write_sequences(spark, args.data, args.output, args.pad_id)


if __name__ == "__main__":
    main()
