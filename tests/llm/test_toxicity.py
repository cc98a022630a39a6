import math
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallywood.llm import queries
from tallywood.llm.compression_judge import CompressionScorer
from tallywood.llm.toxicity import ToxicityModel
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_prose,
    words,
)
from tests.support import assert_rows

# Synthetic insults used as placeholders for toxic language.
INSULTS = ["grobnik", "zarfhead", "dwimble", "snarg", "blughart", "quaxwit"]

LABEL_SCHEMA = "doc_id long, toxic int"


def labelled_rows(seed, n_rows):
    rng = random.Random(seed)
    for doc_id in range(n_rows):
        tokens = words(rng, rng.choice([10, 50, 200, 800]))
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * (2 + len(tokens) // 50)):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        yield doc_id, " ".join(tokens), toxic


@pytest.fixture(scope="module")
def model(spark):
    rows = list(labelled_rows(14, 400))
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows] * 2 + [
        (None, 1),
        (3, None),
        (999, 1),
    ]
    docs_df = make_documents_df(
        spark, [row[:2] for row in rows] + [(None, "a"), (400, None)]
    )
    return ToxicityModel.fit(
        docs_df, spark.createDataFrame([*labels, (400, 0)], LABEL_SCHEMA), 300
    )


def test_classifies_unseen_documents(spark, model):
    rows = list(labelled_rows(15, 300))
    scores = dict(
        model.score(make_documents_df(spark, [row[:2] for row in rows])).collect()
    )
    assert sum((scores[doc_id] >= 0.5) != toxic for doc_id, _, toxic in rows) <= 3


def test_toxic_word_variants_reach_min_gain(model):
    scorer = CompressionScorer(*model.dictionaries)
    assert (
        min(map(scorer.best_gain, ["GROBNIK!", "zarfheads", "ka-blughartish"]))
        >= model.min_gain
    )
    assert max(map(scorer.best_gain, ["kalomi", "weather", "...", ""])) < model.min_gain


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = edge_case_rows()
    scored = model.score(make_documents_df(spark, rows)).collect()
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score < 0.5 for row in scored)
    rekeyed = model.score(
        make_documents_df(spark, [(7, text) for _, text in rows[::-1]], 1)
    ).collect()
    assert sorted(row.score for row in rekeyed) == sorted(row.score for row in scored)


def reference_score(model, scorer, text):
    """Score one text without Spark by counting windows that reach the minimum compression gain."""
    hits = [gain >= model.min_gain for gain in scorer.gains(text or "")]
    peak_hits = max(
        (sum(hits[i : i + 100]) for i, hit in enumerate(hits) if hit), default=0
    )
    features = [*map(math.log1p, (sum(hits), peak_hits, len(hits) / 100)), 1]
    return 1 / (1 + math.exp(-math.sumprod(features, model.weights)))


def assert_matches_reference(spark, model, rows):
    scorer = CompressionScorer(*model.dictionaries)
    expected = [(doc_id, reference_score(model, scorer, text)) for doc_id, text in rows]
    assert_rows(model.score(make_documents_df(spark, rows)), expected)


def test_scores_match_reference_implementation(spark, model):
    long_text = "kalo minu " * 300_000 + " ".join(INSULTS)
    labelled = [(100 + doc_id, text) for doc_id, text, _ in labelled_rows(27, 60)]
    assert_matches_reference(
        spark, model, [*edge_case_rows(), *labelled, (999, long_text)]
    )


def test_scores_are_independent_of_word_separators(spark, model):
    separators = [" ", "\t", "\N{NO-BREAK SPACE}", "\r\n", " | ", ","]
    rows = [
        (n, text.replace(" ", sep))
        for n, text, _ in labelled_rows(28, 40)
        for sep in separators
    ]
    assert model.score(make_documents_df(spark, rows)).distinct().count() == 40


def test_dictionaries_trained_on_text_detect_toxic_passages(spark):
    rng = random.Random(29)

    def make_text(toxic):
        toxic_passage = " ".join(rng.choices([*INSULTS, "you", "utter"], k=12 * toxic))
        return f"{random_prose(rng, 150)} {toxic_passage} {random_prose(rng, 30)}"

    train_rows, test_rows = (
        [(n, make_text(n % 4 == 0)) for n in range(size)] for size in (300, 100)
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n, _ in train_rows], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, train_rows),
        labels_df,
        max_bytes=350_000,
        window_words=4,
    )
    scores = dict(model.score(make_documents_df(spark, test_rows)).collect())
    concordant = [
        scores[a] > scores[b] for a in scores for b in scores if a % 4 == 0 and b % 4
    ]
    assert sum(concordant) > 0.9 * len(concordant)
    assert_matches_reference(
        spark, model, edge_case_rows() + [(100 + n, text) for n, text in test_rows]
    )


def test_classifies_held_out_documents_in_generated_corpus(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.1")
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    scored_df = (
        queries.toxicity_scores(spark, str(data_dir))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_drops_only_toxic_rows(spark, model):
    docs_df = make_documents_df(
        spark,
        [*edge_case_rows(), (70, "ka grobnik lo snarg"), (None, "dwimble quaxwit")],
    )
    filtered_df = model.without_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.collect()) == to_multiset(
        make_documents_df(spark, edge_case_rows()).collect()
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_model_fit_without_labels_drops_no_rows(spark, frame):
    docs_df = make_documents_df(spark, [(1, "grobnik"), (2, None)])
    model = ToxicityModel.fit(make_documents_df(spark, []), frame(LABEL_SCHEMA, []))
    assert model.without_toxic(docs_df).count() == 2


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    flipped = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    assert to_multiset(scored) == to_multiset(
        queries.toxicity_scores(spark, str(tmp_path)).collect()
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    assert all(row.predicted == (row.score >= 0.5) for row in scored)
