import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tallywood.llm import key_arrays, keyed_sums, queries
from tallywood.llm.adaptive_matching import adaptive_scores
from tallywood.llm.lm_scoring import LanguageModel
from tallywood.storage import Scratch
from tests.llm.samples import make_documents_df, edge_case_rows, random_prose
from tests.support import assert_rows

END = b"\xff"


def split_words(text):
    return (text or "").encode().lower().split()


class ReferenceModel:
    """Byte-by-byte prediction by partial matching (PPM) with explicit exclusion sets."""

    def __init__(self, texts, order):
        self.order = order
        self.nodes = defaultdict(Counter)
        self.words = Counter(
            token for text in texts for token in [*split_words(text), END]
        )
        for text in texts:
            for contexts, byte in self.events(text):
                self.learn(contexts, byte)

    def learn(self, contexts, byte):
        for context in contexts:
            self.nodes[context][byte] += 1
            if self.nodes[context][byte] > 1:
                break

    def events(self, text):
        stream = (
            END * self.order + b"".join(word + b" " for word in split_words(text)) + END
        )
        for pos in range(self.order, len(stream)):
            yield (stream[pos - n : pos] for n in range(self.order, -1, -1)), stream[
                pos
            ]

    def probability(self, contexts, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(self.nodes.get, contexts)):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    def scores(self, text):
        counts = [self.words[token] for token in [*split_words(text), END]]
        total = self.words.total()
        unigram_score = sum(
            math.log10((n + 0.1) / (total + 0.1 * (len(self.words) + 1)))
            for n in counts
        )
        log_probs = [
            math.log10(self.probability(*event)) for event in self.events(text)
        ]
        bits_per_byte = -sum(log_probs) * math.log2(10) / len(log_probs)
        return (
            len(counts),
            sum(map(bool, counts)),
            total,
            unigram_score,
            sum(log_probs),
            bits_per_byte,
        )


def training_rows():
    rng = random.Random(24)
    return (
        edge_case_rows()[::2]
        + [(n, random_prose(rng, 60)) for n in range(100, 200)] * 2
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_documents_df(spark, training_rows()))


def assert_matches_reference(spark, model, train_rows, rows):
    reference = ReferenceModel([text for _, text in train_rows], model.trie.order)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    assert_rows(model.score(make_documents_df(spark, rows)), expected)


def test_scores_match_reference_after_save_and_load(spark, model, tmp_path):
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, str(tmp_path))
    model.save(str(tmp_path))
    assert_matches_reference(
        spark,
        LanguageModel.load(spark, str(tmp_path)),
        training_rows(),
        edge_case_rows(),
    )


@pytest.mark.parametrize("order", [0, 6])
def test_scores_match_reference_with_many_blocks_and_salted_joins(
    spark, salted_joins, monkeypatch, order
):
    monkeypatch.setattr(keyed_sums, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(keyed_sums, "MAX_HELD_COUNTS", 10)
    model = LanguageModel.fit(make_documents_df(spark, training_rows()), order)
    assert_matches_reference(
        spark, model, training_rows(), edge_case_rows() + training_rows()[-30:]
    )


def test_value_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        key_arrays, "hash_spans", lambda data, starts, lengths: lengths.view("u8")
    )
    lookup = key_arrays.build_value_lookup(
        pa.array([b"a", b"b", b"cc"]), pa.array([1.0, 2.0, 3.0])
    )
    assert lookup(pa.array([b"cc", b"b", b"a", b"b"])).tolist() == [3, 2, 1, 2]


def test_probabilities_sum_to_one_per_context(spark, frame, model):
    contexts = [b"kalo ", b"xxxka", b"?????", END * 5]
    ngrams = [
        (c.hex(), int.from_bytes([*c, b], "little"))
        for c in contexts
        for b in range(256)
    ]
    with Scratch(spark) as scratch:
        costs_df = model.trie.with_values(
            frame("asker string, key long", ngrams), scratch
        )
        totals = (
            costs_df.selectExpr("asker", "pow(10, -value) AS p")
            .groupBy("asker")
            .sum()
            .collect()
        )
    assert [total for _, total in totals] == pytest.approx([1] * len(contexts))


def test_scoring_penalizes_shuffled_text_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(25)
    text = random_prose(rng, 200)
    rows = [(1, text), (2, "".join(rng.sample(text, len(text))))]
    rows += [(n, "kalo mi " * n) for n in (3, 4, 1_000_000)]
    unseen, shuffled, three_repeats, four_repeats, long_doc = sorted(
        model.score(make_documents_df(spark, rows)).collect()
    )
    assert 2 * unseen.bits_per_byte < shuffled.bits_per_byte
    assert long_doc.n_tokens == 2_000_001
    assert long_doc.score == pytest.approx(
        three_repeats.score + (four_repeats.score - three_repeats.score) * 999_997
    )


def test_model_handles_empty_input_and_rejects_invalid_order(spark):
    model = LanguageModel.fit(make_documents_df(spark, []), 1)
    assert_matches_reference(spark, model, [], [(1, "a b"), (2, None)])
    assert model.score(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="order"):
        LanguageModel.fit(make_documents_df(spark, []), 7)


def test_query_excludes_held_out_documents_from_training(
    spark, sample_dir, sample_rows
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in sample_rows
    }
    reference = ReferenceModel(
        [text for doc_id, text in sample_rows if not held_out[doc_id]], 5
    )
    expected = [
        (doc_id, held_out[doc_id], *reference.scores(text))
        for doc_id, text in sample_rows
    ]
    assert_rows(queries.language_model_scores(spark, sample_dir), expected)


def reference_adaptive_scores(text, order, restart_bytes):
    reference = ReferenceModel([], order)
    log_probs = []
    for pos, ((*contexts,), byte) in enumerate(reference.events(text)):
        if pos % restart_bytes == 0:
            reference.nodes.clear()
        log_probs.append(math.log10(reference.probability(contexts, byte)))
        reference.learn(contexts, byte)
    return (
        len(log_probs),
        sum(log_probs),
        -sum(log_probs) * math.log2(10) / len(log_probs),
    )


def random_noise(rng, n_chars):
    """Generate random text in which short contexts are followed by many distinct bytes."""
    return "".join(chr(rng.randrange(33, 0x800)) for _ in range(n_chars))


@pytest.mark.parametrize(
    ("order", "restart_bytes"), [(0, 1 << 20), (2, 1), (5, 1 << 20), (6, 97)]
)
def test_adaptive_scores_match_reference(spark, order, restart_bytes):
    rows = [
        *edge_case_rows(),
        *training_rows()[-30:],
        (900, random_noise(random.Random(26), 4000)),
    ]
    expected = [
        (doc_id, *reference_adaptive_scores(text, order, restart_bytes))
        for doc_id, text in rows
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "doc_id", "text", "'x' AS score", "-1 AS n_bytes"
    )
    assert_rows(adaptive_scores(docs_df, order, restart_bytes), expected)


def test_adaptive_scores_separate_repetition_prose_and_noise_without_truncation(spark):
    rng = random.Random(27)
    rows = [
        (1, "kalo mi " * 400_000),
        (2, random_prose(rng, 400)),
        (3, random_noise(rng, 1000)),
    ]
    repetitive, prose, noise = sorted(
        adaptive_scores(make_documents_df(spark, rows)).collect()
    )
    assert repetitive.n_bytes == 3_200_001
    assert (
        100 * repetitive.bits_per_byte < prose.bits_per_byte < noise.bits_per_byte / 1.5
    )


def test_adaptive_scores_handle_empty_input_and_reject_invalid_settings(spark):
    assert adaptive_scores(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="order"):
        adaptive_scores(make_documents_df(spark, []), order=7)
    with pytest.raises(ValueError, match="restart_bytes"):
        adaptive_scores(make_documents_df(spark, []), restart_bytes=0)
