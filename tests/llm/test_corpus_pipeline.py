import random
from collections import defaultdict
from itertools import batched, pairwise

import pytest

import corpus_pipeline
from tests.llm.samples import mutate_text, to_multiset, make_documents_df, random_prose
from tests.llm.test_toxicity import LABEL_SCHEMA, labelled_rows


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of labelled documents, one synthetic case per stage, and edge-case rows."""
    rng = random.Random(19)
    line = random_prose(rng, 12)
    body = random_prose(rng, 300)
    passage = random_prose(rng, 60)
    intro, outro, unique_line = (random_prose(rng, 40) for _ in range(3))
    rewrapped = mutate_text(rng, body, 1).replace(" ", "\n", 150)
    page = "\n".join(random_prose(rng, 15) for _ in range(30))
    inputs = {
        1000: f"{line}\n{body}\n{passage}",
        1001: "you grobnik, you snarg",
        1002: f"{unique_line}\n{line} ka",
        1003: " ".join(body.split()[:150]) + "\n" + rewrapped.split("\n")[-1],
        1004: f"{intro} <{passage}> {outro}",
        1005: None,
        1006: "",
        1007: page,
        1008: f"{page}\nwith a line of its own",
        None: line,
    }
    outputs = inputs | {
        1001: False,
        1002: unique_line,
        1003: False,
        1004: f"{intro} <> {outro}",
    }
    outputs[1008] = False
    for doc_id, pattern in (1010, "="), (1012, "-+"), (1014, "abcdefg"):
        long_run = pattern * (1_000_000 // len(pattern))
        inputs |= {doc_id: pattern * 60, doc_id + 1: f"{doc_id}({long_run})"}
        outputs |= {doc_id: pattern * 60, doc_id + 1: f"{doc_id}()"}
    labelled = list(labelled_rows(20, 150))
    rows = [row[:2] for row in labelled] + [*inputs.items(), (1000, inputs[1000])]
    non_toxic = {doc_id: text for doc_id, text, toxic in labelled if not toxic}
    expected = non_toxic | {
        doc_id: text for doc_id, text in outputs.items() if text is not False
    }
    return rows, [row[::2] for row in labelled], expected


def write_tables(spark, output_dir, rows, labels):
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, corpus, word_ids
):
    rows, labels, expected = corpus
    chunks_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, labels))
    tokens_by_doc = defaultdict(list)
    for chunk in chunks_df.orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += chunk.ids
    assert tokens_by_doc == {
        doc_id: [*word_ids(text), 1] for doc_id, text in expected.items()
    }


def test_write_sequences_recovers_from_lost_shuffle_output(
    spark, tmp_path, corpus, word_ids, salted_joins, lost_outputs
):
    rows, labels, expected = corpus
    data_dir = write_tables(spark, tmp_path, rows, labels)
    sequences = corpus_pipeline.write_sequences(
        spark, data_dir, str(tmp_path / "out"), 0
    ).collect()
    assert len(lost_outputs) > 10
    assert to_multiset(
        (doc_id, row.ids[start:end])
        for row in sequences
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, row.n_tokens])
        )
    ) == to_multiset(
        (doc_id, chunk)
        for doc_id, text in expected.items()
        for chunk in batched([*word_ids(text), 1], 2048)
    )


def test_line_dedup_updates_n_chars(spark, frame):
    docs_df = frame(
        "doc_id long, text string, n_chars long",
        [(1, "a b\né\na b", 9), (2, None, None)],
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, "")
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.collect()) == to_multiset(
        [(1, "a b\né", 5), (2, None, None)]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
