import random
import re
from collections import Counter, defaultdict
from itertools import batched
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywood.llm import spelling_variants
from tallywood.llm.fm_index import LEFT, RIGHT, FmIndex
from tallywood.llm.search_scheme import find_one_edit_pairs
from tallywood.llm.spelling_variants import VariantConfig, group_variants
from tallywood.storage import Scratch
from tests.llm.samples import to_multiset, make_documents_df, edge_case_rows

VOCABULARIES = st.sets(
    st.text("abé\U0001f9a9", min_size=1, max_size=6), min_size=1, max_size=60
)


def is_spelling_variant(left, right):
    prefix_len = len(commonprefix([left, right]))
    suffix_matches = (
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
    return left != right and any(suffix_matches)


def split_runs(text):
    runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [run.encode().lower().decode() for run in runs]


def reference_variants(occurrences, config=VariantConfig()):
    """Yield (word, form, root, n, n_near, form_n) by comparing all words of similar length."""
    counts = Counter(word for word in occurrences if len(word) >= config.min_length)
    counts = {word: n for word, n in counts.items() if n >= config.min_count}
    by_length = defaultdict(list)
    for word in counts:
        by_length[len(word)].append(word)
    forms, neighbor_counts = {}, {}
    for word, n in counts.items():
        candidates = (
            other for delta in (-1, 0, 1) for other in by_length[len(word) + delta]
        )
        neighbors = sorted(
            (-counts[other], other)
            for other in candidates
            if is_spelling_variant(word, other)
        )
        forms[word] = (
            neighbors[0][1]
            if neighbors and -neighbors[0][0] >= config.ratio * n
            else None
        )
        neighbor_counts[word] = len(neighbors)
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, form, root, counts[word], neighbor_counts[word], counts.get(form)


def similar_words():
    """Generate words with tied counts from a small alphabet, so most have many one-edit neighbors."""
    rng = random.Random(22)
    prefixes = ["", "", "prefixed"] * 300
    words = {
        prefix + "".join(rng.choices("abÉé", k=rng.randint(4, 7)))
        for prefix in prefixes
    }
    return [
        word
        for word in sorted(words)
        for _ in range(rng.choice([4, 5, 5, 5, 25, 25, 125]))
    ]


@given(VOCABULARIES, st.data())
@settings(deadline=None)
def test_fm_index_match_extension_is_independent_of_direction_order(words, data):
    words = sorted(words)
    index = FmIndex(words)
    word_id = data.draw(st.integers(0, len(words) - 1))
    delimited = [f"#{word}#" for word in words]
    pattern = delimited[word_id]
    matches = index.empty_matches(1)
    start = end = data.draw(st.integers(2, len(pattern) - 1))
    directions = data.draw(
        st.permutations([LEFT] * (start - 1) + [RIGHT] * (len(pattern) - end))
    )
    for direction in LEFT, *directions:
        start = start - (direction == LEFT)
        end = end + (direction == RIGHT)
        pos = index.starts[word_id] - 1 + (start if direction == LEFT else end - 1)
        matches = index.extended(matches, index.text[[pos]], direction)
        assert matches.size[0] == len(
            re.findall(f"(?={pattern[start:end]})", " ".join(delimited))
        )
    assert matches.forward.tolist() == [word_id]


@given(VOCABULARIES)
@settings(deadline=None)
def test_each_one_edit_pair_is_found_at_exactly_one_position(words):
    words = sorted(words)
    word_indices, positions = np.array(
        [(i, pos) for i, w in enumerate(words) for pos in range(len(w))]
    ).T
    pairs = zip(
        *find_one_edit_pairs(FmIndex(words), word_indices, positions, positions + 1)
    )
    expected = [
        (a, b)
        for a in words
        for b in words
        if is_spelling_variant(a, b) and len(a) >= len(b)
    ]
    assert sorted((words[i], words[j]) for i, j in pairs) == expected


def test_variant_groups_match_reference(spark):
    words, long_word = similar_words(), "ab" * 1000
    random.Random(23).shuffle(words)
    texts = ["-".join(batch).replace("pre", "PRE") for batch in batched(words, 500)]
    texts += [
        f"{long_word} " * 25,
        f"{long_word[:700]}{long_word[701:]} {long_word}c ×÷×÷×÷ " * 5,
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    expected = list(
        reference_variants(run for _, text in rows for run in split_runs(text))
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    variants_df = spelling_variants.spelling_variants(make_documents_df(spark, rows))
    assert to_multiset(variants_df.collect()) == to_multiset(expected)


def test_hot_keys_are_split_without_losing_pairs(spark, frame, monkeypatch):
    monkeypatch.setattr(spelling_variants, "MAX_WORDS_PER_KEY", 6)
    monkeypatch.setattr(spelling_variants, "ZONES_PER_SHARD", 300)
    words = [*similar_words(), "a", "b", "ab", "日本", "日本語"]
    config = VariantConfig(1, 1, 2)
    variants_df = group_variants(frame("word string", [*words, None]), config)
    assert to_multiset(variants_df.collect()) == to_multiset(
        reference_variants(words, config)
    )
    with Scratch(spark) as scratch:
        zones_df = spelling_variants._assign_edit_zones(
            variants_df.select("word", "n"), scratch
        )
        assert zones_df.groupBy("key").count().filter("count > 6").isEmpty()


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    assert (
        spelling_variants.spelling_variants(make_documents_df(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError, match="ratio"):
        VariantConfig(ratio=1)
