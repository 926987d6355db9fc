"""Language identification with a byte-level convolutional network, trained on labelled documents."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import bytenet
from feedmill.llm.tables import staged
from feedmill.llm.tasks import with_text_columns
from feedmill.llm.words import enumerate_groups
from feedmill.operators.ordering import numbered

UNDETERMINED = "und"

_DRAWS = 1 << 62
_IS_LETTER_BYTE = np.array(
    [bytes([code]).isalpha() or 127 < code < 255 for code in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A network that classifies windows of ``window`` bytes into one of ``languages``."""

    languages: tuple[str, ...]
    net: bytenet.ByteNet
    window: int

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Predict each text's language and probability, averaging windows weighted by letter count."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        # Overlap the windows so that the widest filter covers every position in the text.
        stride = self.window - max(map(len, self.net.filters)) + 1
        lengths = np.array([len(text) for text in texts])
        text_indices, window_indices = enumerate_groups(
            np.maximum(-(-lengths // stride), 1)
        )
        starts = (np.cumsum(lengths + self.window) - lengths - self.window)[
            text_indices
        ] + window_indices * stride
        data = (bytes([bytenet.PADDING]) * self.window).join([*texts, b""]).lower()
        windows = sliding_window_view(np.frombuffer(data, np.uint8), self.window)[
            starts
        ]

        weighted_probs = self.net.probabilities(windows) * _IS_LETTER_BYTE[windows].sum(
            axis=1, keepdims=True
        )
        weighted_probs = np.add.reduceat(
            weighted_probs, np.flatnonzero(window_indices == 0)
        )
        has_letters = np.array(
            [any(map(str.isalpha, text.decode(errors="ignore"))) for text in texts]
        )
        predictions = np.where(
            has_letters,
            np.array(self.languages)[weighted_probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = weighted_probs.max(axis=1) / np.maximum(
            weighted_probs.sum(axis=1), np.finfo(float).tiny
        )
        return predictions.tolist(), scores.round(6) * has_letters

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        arrays = [
            {"shape": param.shape, "values": param.ravel()}
            for param in self.net.parameters
        ]
        row = {
            "languages": [self.languages],
            "window": [self.window],
            "arrays": [arrays],
        }
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        languages, window, arrays = spark.read.parquet(path).first()
        *filters, weights, bias = (
            np.float32(param.values).reshape(param.shape) for param in arrays
        )
        return cls(tuple(languages), bytenet.ByteNet(filters, weights, bias), window)


def fit(
    labelled_df: DataFrame,
    max_per_language: int = 1000,
    max_examples: int = 50_000,
    excerpt_chars: int = 1024,
    filter_widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    window: int = 96,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a bounded sample: one excerpt of ``excerpt_chars`` from each of at most
    ``max_per_language`` texts per language, up to ``max_examples`` in total. Sampling is by text
    hash, so the model does not depend on partitioning. More than a dozen languages require more
    filters and steps. With no examples, the model has no languages.
    """
    is_valid = F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    labelled_df = labelled_df.select("lang", "text").filter(is_valid)
    sample_hash = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(_DRAWS))
    language_counts = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct(sample_hash).alias("count")
    )
    language_counts = language_counts.orderBy(F.desc("count"), "lang").limit(
        max_examples
    )
    start = (
        sample_hash % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    ).cast("int")
    # Downsample each language to twice its quota so that a large one cannot skew a single task.
    excerpts = (
        labelled_df.join(F.broadcast(language_counts), "lang")
        .filter(sample_hash / _DRAWS * F.col("count") < 2 * max_per_language)
        .select("lang", sample_hash, F.substr("text", start + 1, F.lit(excerpt_chars)))
        .toDF("lang", "draw", "part")
        .distinct()
    )
    sample = numbered(staged(excerpts, "excerpts"), ["lang"], ["draw"], "turn")
    sample = (
        sample.filter(F.col("turn") <= max_per_language)
        .orderBy("turn", "lang")
        .limit(max_examples)
    )
    examples: dict[str, list[bytes]] = {}
    for language, excerpt in sample.select(
        "lang", F.col("part").cast("binary")
    ).collect():
        examples.setdefault(language, []).append(bytes(excerpt).lower())

    languages = tuple(sorted(examples))
    rng = np.random.default_rng(seed)
    net = bytenet.ByteNet.untrained(
        filter_widths, filters_per_width, len(languages), rng
    )
    if languages:
        bytenet.train(net, [examples[name] for name in languages], window, steps, rng)
    return LanguageModel(languages, net, window)


def with_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, from 0 to 1, to the ``keep`` columns (default: all).

    Each row is classified independently on its full text, so duplicate rows get identical results.
    Null texts and texts without letters are ``und`` with score 0, as is every text if the model has
    no languages. Ties go to the first language in sort order. Existing columns named like an output
    column are replaced. Empty input gives an empty result.
    """
    return with_text_columns(
        docs, model.predict, "lang_pred string, score double", keep=keep
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any known) with at least ``min_score``.

    Texts are classified as in ``with_language``: those that are null, empty or have no letters are
    dropped, and duplicate rows get the same outcome. All columns are preserved unchanged, whatever
    their names. Empty input gives an empty result.
    """
    allowed_languages = list(model.languages if languages is None else languages)

    def flag_accepted(texts: list[bytes]) -> list:
        predictions, scores = model.predict(texts)
        return [np.isin(predictions, allowed_languages) & (scores >= min_score)]

    flag_column = f"accepted_{uuid.uuid4().hex}"
    return (
        with_text_columns(docs, flag_accepted, f"{flag_column} boolean")
        .filter(flag_column)
        .drop(flag_column)
    )
