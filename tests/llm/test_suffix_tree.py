"""The suffix tree matches a reference model, is normalized, and learns only real dependencies."""

import math
import random
from collections import Counter, defaultdict

import pytest

from feedmill.llm import suffix_tree
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted

END_TOKEN = b""


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def iter_token_contexts(text, depth):
    """Yield each token with its preceding contexts, ordered from empty to longest."""
    padded = [END_TOKEN, *tokenize_text(text)]
    for i in range(1, len(padded)):
        yield padded[i], [
            tuple(padded[i - size : i]) for size in range(min(depth, i) + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts, depth=3):
        self.depth = depth
        self.after = defaultdict(Counter)
        self.weights = {}
        for text in texts:
            for token, contexts in iter_token_contexts(text, depth):
                for context in contexts:
                    self.after[context][token] += 1
        self.total = self.after[()].total()
        for context in sorted(self.after, key=len)[1:]:
            if self.after[context].total() >= 2:
                gain, weight = max(
                    (self.gain(context, w), w) for w in suffix_tree.WEIGHTS
                )
                if gain >= 5:
                    self.weights[context] = weight

    def refined(self, context, token, weight, counts):
        backoff_weight = 1 - weight * (counts.total() - len(counts)) / counts.total()
        discounted_prob = weight * max(counts[token] - 1, 0) / counts.total()
        return discounted_prob + backoff_weight * self.probability(context[1:], token)

    def probability(self, context, token):
        if not context:
            return (self.after[()][token] + 0.1) / (
                self.total + 0.1 * (len(self.after[()]) + 1)
            )
        if context not in self.weights:
            return self.probability(context[1:], token)
        return self.refined(context, token, self.weights[context], self.after[context])

    def gain(self, context, weight):
        counts, gain = self.after[context], 0
        for token, count in counts.items():
            leave_one_out_prob = self.refined(
                context, token, weight, counts - Counter([token])
            )
            gain += count * math.log(
                leave_one_out_prob / self.probability(context[1:], token)
            )
        return round(gain, 4)

    def row(self, text):
        token_contexts = list(iter_token_contexts(text, self.depth))
        n_known = sum(token in self.after[()] for token, _ in token_contexts)
        unigram_score = sum(
            math.log10(self.probability((), token)) for token, _ in token_contexts
        )
        score = sum(
            math.log10(self.probability(contexts[-1], token))
            for token, contexts in token_contexts
        )
        return len(token_contexts), n_known, unigram_score, score


def phrases(seed: int) -> str:
    """Generate synthetic text in which the word after "of" depends on the word before it."""
    rng = random.Random(seed)
    phrase_pool = ["Cup of tea", "piece of cake", "out of the blue", *prose(0, 12)]
    return " ".join(rng.choices(phrase_pool, k=rng.randrange(30)))


@pytest.fixture(scope="module")
def training():
    return [*map(phrases, range(150)), None, "", phrases(1)]


@pytest.fixture(scope="module")
def tree(spark, training):
    return suffix_tree.fit(
        with_conflicting_columns(documents(spark, training), "count", "context")
    )


def test_scores_match_reference(spark, training, tree, huge, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(suffix_tree, "SHARD_KEYS", 300)
    texts = [*map(phrases, range(140, 170)), *EDGE_CASE_TEXTS, "cup of tea " * 9000]
    rows = [*enumerate(texts), (None, "cup of tea"), (None, "cup of tea")]
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "block", "score")
    reference = ReferenceSuffixTree(training)
    assert [
        tree.contexts.filter(f"depth = {depth}").count() for depth in (1, 2, 3)
    ] == [
        sum(len(context) == depth for context in reference.weights)
        for depth in (1, 2, 3)
    ]
    expected = [(doc_id, *reference.row(text)) for doc_id, text in rows]
    assert_same_rows(suffix_tree.score_documents(docs, tree).collect(), expected)


def test_retains_rare_contexts_in_large_corpus(spark):
    rare_texts = ["north by the sea", "south by the lake"]
    training = [*["tick tock " * 1000] * 100, *rare_texts * 8, *["seldom seen"] * 3]
    reference = ReferenceSuffixTree(training)
    texts = [*rare_texts, "seldom seen", "north by the lake"]
    assert {(b"seldom",), (b"north", b"by", b"the")} <= reference.weights.keys()
    tree = suffix_tree.fit(documents(spark, training))
    scores = suffix_tree.score_documents(documents(spark, texts), tree)
    assert_same_rows(
        scores.collect(), [(i, *reference.row(text)) for i, text in enumerate(texts)]
    )


def test_saturated_filter_does_not_change_scores(spark, training, tree, monkeypatch):
    docs = documents(spark, map(phrases, range(140, 170)))
    expected = suffix_tree.score_documents(docs, tree).collect()
    monkeypatch.setattr(suffix_tree, "FILTER_BITS", 6)
    saturated_tree = suffix_tree.fit(documents(spark, training))
    assert_same_rows(
        suffix_tree.score_documents(docs, saturated_tree).collect(), expected
    )


def test_probabilities_sum_to_one_for_every_context(training):
    reference = ReferenceSuffixTree(training)
    for context in reference.weights:
        vocab = [*reference.after[()], b"unknown"]
        assert sum(
            reference.probability(context, token) for token in vocab
        ) == pytest.approx(1)


def test_longer_contexts_distinguish_phrases(spark, tree):
    docs = documents(spark, ["cup of tea piece of cake", "cup of cake piece of tea"])
    (*_, baseline, score), (*_, swapped_baseline, swapped_score) = collect_sorted(
        suffix_tree.score_documents(docs, tree)
    )
    assert baseline == pytest.approx(swapped_baseline)
    assert score > baseline + 3 and swapped_score < score - 3


def test_save_and_load_preserves_scores(spark, tree, tmp_path):
    tree.save(f"{tmp_path}/tree")
    loaded = suffix_tree.SuffixTree.load(spark, f"{tmp_path}/tree")
    docs = documents(spark, [phrases(999)])
    assert collect_sorted(suffix_tree.score_documents(docs, loaded)) == collect_sorted(
        suffix_tree.score_documents(docs, tree)
    )


def test_retains_few_contexts_for_independent_words(spark):
    docs = documents(
        spark, [" ".join(prose(seed, 2000, vocabulary=20)) for seed in range(10)]
    )
    assert suffix_tree.fit(docs, max_depth=2).contexts.count() < 10


def test_empty_tables(spark, tree):
    empty_df = documents(spark, [])
    assert not suffix_tree.score_documents(empty_df, tree).count()
    untrained_scores = suffix_tree.score_documents(
        documents(spark, ["new words"]), suffix_tree.fit(empty_df)
    )
    assert collect_sorted(untrained_scores) == [(0, 3, 0, 0.0, 0.0)]
