import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallywood.llm import words
from tallywood.llm.arrays import bounded_slices
from tallywood.llm.tokenizing import Encoder, Vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS

TEXTS = st.lists(
    st.text("ab B'sé1.^\n\t\r\xa0\x00\N{IDEOGRAPHIC SPACE}", max_size=30), max_size=5
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = words.hash_words(pa.array(["x", *texts], pa.string())[1:])
    tokenized = [text.lower().encode().split() for text in texts]
    all_words = [word for tokens in tokenized for word in tokens]
    assert np.diff(offsets).tolist() == [len(tokens) for tokens in tokenized]
    assert (
        len(set(zip(all_words, hashes.tolist(), strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


@pytest.mark.parametrize("name", ["word_vocabulary", "byte_vocabulary"])
def test_per_word_encoding_matches_full_text_encoding(request, name):
    encoder = Encoder(request.getfixturevalue(name).definition)

    def assert_matches_library(texts):
        actual = encoder.encode(pa.array(texts, pa.string()))
        assert actual.to_pylist() == encoder.library_ids(texts)

    assert_matches_library(EDGE_CASE_TEXTS[1:])
    assert_matches_library([" ".join(f"w{n} ^ a^b ^^" for n in range(300))])
    settings(deadline=None, max_examples=300)(given(TEXTS)(assert_matches_library))()


def test_rejects_context_dependent_tokenizer(tmp_path, byte_vocabulary):
    tokenizer = Tokenizer.from_str(byte_vocabulary.definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    with pytest.raises(ValueError, match="independently"):
        Vocabulary.load(str(tmp_path / "spaced.json"))


def test_memo_returns_correct_results_after_eviction(monkeypatch):
    monkeypatch.setattr(words, "MEMO_WORDS", 20)
    cache_misses = []
    memo = words.Memo.word_by_word(
        lambda word: cache_misses.append(word) or len(word), pa.int64()
    )
    for lengths in ([1, 2, 1], [2, 1], range(1, 40), range(50, 0, -1), []):
        assert memo(pa.array([b"x" * n for n in lengths], pa.binary())).to_pylist() == [
            *lengths
        ]
    assert cache_misses.count("x") == 1
    assert len(cache_misses) > len(set(cache_misses))


def test_bounded_slices_respect_limit_and_cover_input():
    slices = bounded_slices(np.array([0, 3, 2, 9, 0, 5, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
