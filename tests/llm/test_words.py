"""The vectorized lexer matches regex tokenization, and its hashes identify words and n-grams."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import words as lexer

TEXTS_STRATEGY = st.lists(
    st.text("aAb é\n\t\x00.", max_size=60).map(str.encode), min_size=1, max_size=5
)


@given(TEXTS_STRATEGY, st.booleans())
@settings(deadline=None)
def test_split_matches_regex_tokenization(texts, lower):
    words = lexer.split(texts, lower=lower)
    expected = [
        re.findall(rb"[^ \t-\r]+", text.lower() if lower else text) for text in texts
    ]
    tokens = words.spelled(np.arange(len(words.starts)))
    assert tokens == sum(expected, [])
    assert words.counts.tolist() == [*map(len, expected)]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_word_hash_depends_on_every_byte():
    variants = {
        b"a" * i + b"b" + b"a" * (n - i) for n in range(50) for i in range(n + 1)
    }
    assert len(set(lexer.split(list(variants)).hashes())) == len(variants)


@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=80), st.integers(1, 36))
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(words, length):
    hashes = lexer.run_hashes(lexer.split([b" ".join(words)]).hashes(), length)
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
@settings(deadline=None)
def test_hash_index_matches_binary_search(indexed_keys, extra_keys):
    sorted_keys = np.array(sorted(indexed_keys), np.uint64)
    lookup_keys = np.array([*extra_keys, *indexed_keys], np.uint64)
    assert (
        lexer.HashIndex(sorted_keys).places(lookup_keys)
        == lexer.find_sorted_indices(sorted_keys, lookup_keys)
    ).all()
