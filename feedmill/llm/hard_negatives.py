"""Hard negative mining for contrastive training.

A negative has a different label from its anchor and scores within a band below one of the anchor's
positives: high enough to be hard, but low enough not to be a mislabelled positive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.segment_search import SegmentIndex

# Inner products of vectors below this squared norm fit safely in 64 bits.
MAX_SQUARED_NORM = 2**62


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    band_percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Find each anchor's top ``num_positives`` and the top ``num_negatives`` in each one's score band.

    ``embeddings`` has ``vec_id``, an integer ``label`` and ``embedding``; other columns are
    ignored. ``is_anchor`` is a predicate on the first two. Scores are exact inner products of the
    vectors from ``quantise_embeddings``, and ties go to the smaller id. Positives are other rows
    with the anchor's label. ``band_percent`` gives inclusive bounds as percentages of the
    positive's score, so a positive that scores below zero has no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``. Duplicate ids count once, short or empty vectors are zero-padded, and
    empty input gives an empty result.
    """
    index = SegmentIndex.of(quantise_embeddings(embeddings, scale))
    return mine_from_index(index, is_anchor, num_positives, num_negatives, band_percent)


def mine_from_index(
    index: SegmentIndex,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    band_percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Like ``mine_hard_negatives``, but with a prebuilt index reusable across anchors and bands."""
    anchors = index.entries.select("vec_id", "label", "vector").filter(is_anchor)
    unbounded_band = _score_band(F.lit(0), F.lit(-(2**63)), F.lit(2**63 - 1))
    positives = index.best(
        anchors.withColumn("bands", F.array(unbounded_band)),
        num_positives,
        same_label=True,
    )
    positives = positives.selectExpr(
        "query_id", "vec_id AS band", "score AS positive_score"
    )

    low, high = (
        F.col("positive_score").cast("decimal(20)") * percent / 100
        for percent in band_percent
    )
    bands = positives.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.collect_list(_score_band(F.col("band"), F.ceil(low), F.floor(high))).alias(
            "bands"
        )
    )
    negatives = index.best(
        anchors.join(bands, "vec_id"), num_negatives, same_label=False
    )
    return negatives.join(positives, ["query_id", "band"]).selectExpr(
        "query_id AS anchor_id",
        "band AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id``, ``label`` and a ``vector`` with each component quantised to ``floor(scale * x)``.

    Rows with a null id, label, embedding or component are dropped, as are rows with a component
    that is non-finite or large enough for scores to overflow 64 bits.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    scaled_df = embeddings.select(
        *[F.col(name).cast("bigint") for name in ("vec_id", "label")],
        scaled.alias("vector")
    )
    # The norm check also drops NaN (which Spark orders above all numbers) and nulls (which propagate).
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.dropna(subset=["vec_id", "label"]).filter(
        squared_norm < MAX_SQUARED_NORM
    )
    return valid_df.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x).cast("int"))
    )


def _score_band(band_id: Column, min_score: Column, max_score: Column) -> Column:
    fields = {"band": band_id, "lowest": min_score, "highest": max_score}
    return F.struct(
        *[value.cast("bigint").alias(field) for field, value in fields.items()]
    )
