"""Tests for byte-level language identification: training, full-text inference and edge cases."""

import random

import numpy as np
import pytest

from feedmill.llm import bytenet, language
from tests.llm.corpus import DOCS_SCHEMA, documents, with_conflicting_columns
from tests.support import make_df, collect_sorted

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "ab": ["tak", "mir", "nos"],
    "ba": ["kat", "rim", "son"],
    "cy": ["жи", "ло", "ша"],
}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(lang, 40, seed), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return make_df(
        spark,
        LABELLED_SCHEMA,
        [*rows, (None, "xx"), ("123", "yy"), ("unlabelled", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit(labelled, steps=60)


def test_fit_retains_rare_languages_despite_nulls_and_duplicates(spark, labelled):
    invalid_df = spark.range(400_000).selectExpr("if(id % 2 = 0, NULL, '123')", "'cy'")
    duplicates_df = spark.range(400_000).selectExpr("'zuzu zozo'", "'zz'")
    model = language.fit(labelled.union(invalid_df).union(duplicates_df), steps=1)
    assert model.languages == ("ab", "ba", "cy", "zz")


def test_probabilities_match_reference_forward_pass(model):
    net = model.net
    window = generate_text("ab", 4).encode() + generate_text("cy", 2).encode()

    def apply_filter(kernel: np.ndarray, channel: int, start: int) -> float:
        return sum(
            float(tap[window[start + offset], channel])
            for offset, tap in enumerate(kernel)
        )

    features = [
        max(
            0,
            *[
                apply_filter(kernel, channel, start)
                for start in range(len(window) - len(kernel) + 1)
            ],
        )
        for kernel in net.filters
        for channel in range(kernel.shape[2])
    ]
    exp_logits = np.exp(features @ net.weights + net.bias)
    (actual,) = net.probabilities(np.frombuffer(window, np.uint8)[None])
    assert actual == pytest.approx(exp_logits / exp_logits.sum(), abs=1e-4)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_net = bytenet.ByteNet.untrained((1, 2, 5), 3, 4, rng)
    net = bytenet.ByteNet(
        [kernel.astype(float) for kernel in initial_net.filters],
        initial_net.weights,
        initial_net.bias,
    )
    windows = rng.integers(6, size=(5, 12), dtype=np.uint8)
    labels = rng.integers(4, size=5)
    directions = [rng.normal(size=param.shape) for param in net.parameters]

    def compute_loss(step: float) -> float:
        *filters, weights, bias = [
            param + step * direction
            for param, direction in zip(net.parameters, directions)
        ]
        perturbed_net = bytenet.ByteNet(filters, weights, bias)
        return -np.log(
            perturbed_net.probabilities(windows)[np.arange(5), labels]
        ).mean()

    derivative = sum(
        (grad * direction).sum()
        for grad, direction in zip(net.gradients(windows, labels), directions)
    )
    assert derivative == pytest.approx(
        (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7, rel=1e-4
    )


def test_predicts_language_of_unseen_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(5)]
    texts = [
        generate_text(lang, 3 + 9 * (seed % 5), 100 + seed)
        for seed, lang in enumerate(expected)
    ]
    actual = collect_sorted(language.with_language(documents(spark, texts), model))
    assert model.languages == tuple(SYLLABLES)
    assert [lang for _, _, lang, _ in actual] == expected
    assert all(0.5 < score <= 1 for *_, score in actual)


def test_prediction_uses_full_text(model):
    (lang,), (score,) = model.predict(
        [f"{generate_text('ab', 20_000)} {generate_text('ba', 60_000)}".encode()]
    )
    assert (lang, score) == ("ba", pytest.approx(0.75, abs=0.03))


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "жи"),
        (4, "жило"),
        (4, "жило"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "SCORE", "c0")
    result = language.with_language(docs, model)
    assert result.columns == ["doc_id", "text", "c0", "odd.name", "lang_pred", "score"]
    assert collect_sorted(result.filter("score = 0"), "doc_id", "lang_pred") == [
        (1, "und"),
        (2, "und"),
        (3, "und"),
    ]
    filtered_df = language.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id") == [(4,), (4,), (None,)]
    assert not language.filter_by_language(docs, model, languages=["ab"]).count()
    assert not language.with_language(docs.limit(0), model).count()


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = language.fit(labelled.repartition(5), steps=60)
    assert all(map(np.array_equal, retrained.net.parameters, model.net.parameters))


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = language.LanguageModel.load(spark, f"{tmp_path}/model")
    assert loaded.predict([b"takmir rim"]) == model.predict([b"takmir rim"])


def test_predicts_undetermined_when_trained_without_labels(spark):
    model = language.fit(make_df(spark, LABELLED_SCHEMA, [("some text", None)]))
    result = language.with_language(documents(spark, ["some text"]), model)
    assert collect_sorted(result, "lang_pred", "score") == [("und", 0.0)]


def test_ties_resolve_to_first_language():
    net = bytenet.ByteNet([np.zeros((2, 256, 1))], np.zeros((1, 2)), np.zeros(2))
    assert language.LanguageModel(("aa", "bb"), net, 8).predict([b"text"]) == (
        ["aa"],
        [0.5],
    )
