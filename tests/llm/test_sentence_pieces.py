import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallywood.llm import queries, sentence_pieces
from tallywood.llm.prefix_table import PrefixTableEncoder
from tallywood.llm.tokenizing import vocabulary_path
from tests.llm.samples import to_multiset, make_documents_df, edge_case_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.PieceModel.load(vocabulary_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def codec(model):
    return sentence_pieces.PieceCodec(**vars(model))


def merge_greedily(word, scores):
    symbols = list(word)
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in _adjacent_pairs(symbols)
        if a + b in scores
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


def _adjacent_pairs(symbols):
    return enumerate(zip(symbols, symbols[1:]))


@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=25
    ),
    st.text("ab", max_size=25),
)
@settings(deadline=None, max_examples=400)
def test_prefix_table_matches_greedy_bpe_with_tied_and_unordered_scores(scores, word):
    vocabulary = ["a", "b", *scores]
    pieces = {
        piece: (token_id, scores.get(piece, 0))
        for token_id, piece in enumerate(vocabulary)
    }
    ids = PrefixTableEncoder(pieces, []).encode(word)
    assert [vocabulary[token_id] for token_id in ids] == merge_greedily(word, scores)


def test_encode_matches_sentencepiece_on_long_texts_with_and_without_spaces(
    codec, library
):
    texts = ["the same few words again " * 100_000, "unbroken" * 20_000]
    assert codec.encode(pa.array(texts), False).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_on_random_strings(codec, model, library):
    rng = random.Random(2)
    fragments = [*model.pieces, *[" ", "  ", "\n"] * 2000, *map(chr, range(0xD000))]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [" " * n + suffix for n in range(80) for suffix in ("", "x", "the")]
    assert codec.encode(pa.array(texts), False).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(codec, library):
    rng = random.Random(3)
    byte_fallback_ids = [byte + 3 for byte in "é日 ".encode()]
    id_pool = [
        *range(400),
        *[0, 1, 2, library.piece_to_id(sentence_pieces.SPACE_MARK), *byte_fallback_ids]
        * 40,
    ]
    id_lists = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(5000)]
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in id_lists]


def test_decode_rejects_out_of_range_id(codec):
    with pytest.raises(ValueError, match="ids from 0"):
        codec.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_encodes_and_decodes_edge_case_rows(spark, model, library):
    rows = edge_case_rows()
    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    encoded_df = sentence_pieces.encode(make_documents_df(spark, rows), model)
    assert to_multiset(encoded_df.collect()) == to_multiset(expected)
    decoded_df = sentence_pieces.decode(encoded_df, model)
    assert to_multiset(decoded_df.collect()) == to_multiset(
        (doc_id, library.decode(ids)) for doc_id, ids in expected
    )


def test_handles_null_ids_and_empty_input(spark, frame, model):
    encoded_df = frame(
        "doc_id long, ids array<long>", [(1, None), (2, [None, 272])]
    ).coalesce(1)
    assert to_multiset(
        sentence_pieces.decode(encoded_df, model).collect()
    ) == to_multiset([(1, ""), (2, "the")])
    assert (
        sentence_pieces.round_trip(make_documents_df(spark, []), model).collect() == []
    )


def test_query_digests_match_sentencepiece(spark, sample_dir, sample_rows, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text, add_eos=True)
        payloads = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    actual = queries.sentence_piece_digests(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(
        compute_digests(*row) for row in sample_rows
    )
