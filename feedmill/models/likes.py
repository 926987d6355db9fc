"""Predict a post's ln(1 + likes) from author statistics and post format features.

A saved model is a directory containing a ridge regression and its author statistics table.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text import topics
from feedmill.functions.times import to_calendar_date
from feedmill.operators.lookup import lookup
from feedmill.sources import files
from feedmill.store.current import current_posts, get_current_ranks
from feedmill.store.table import Table

RIDGE_PENALTY = 1e-4

# Floating-point sums vary slightly between runs, so round predictions to keep them reproducible.
DECIMALS = 6


def examples(posts: DataFrame) -> DataFrame:
    """Return current posts with known likes, with label ``actual`` and format features ``form``."""
    featurized = posts.withColumn("form", _post_format_features())
    return (
        current_posts(featurized, "uid", "created_at", "like_count", "form")
        .filter("like_count >= 0")
        .select(
            "mid", "uid", "created_at", "form", F.log1p("like_count").alias("actual")
        )
    )


def train(
    training_df: DataFrame, ranks: DataFrame, cutoff: date, model_dir: str
) -> None:
    """Fit on ``examples`` and leaderboard scores crawled before ``cutoff``, and save the model."""
    history = training_df.groupBy("uid").agg(
        F.count("*").alias("posts"), F.sum("actual").alias("sum")
    )
    rank_scores = (
        get_current_ranks(
            ranks.filter(to_calendar_date("crawled_at") < cutoff), "score"
        )
        .filter(F.abs("score") < math.inf)
        .groupBy("uid")
        .agg(F.avg("score").alias("score"))
    )
    author_stats = _author_table(training_df, model_dir).replace(
        history.join(rank_scores, "uid", "full")
    )
    if author_stats.filter("posts > 0").isEmpty():
        return
    # Exclude each post from its author's statistics (leave-one-out) to avoid target leakage.
    leave_one_out = lookup(training_df, author_stats, ["uid"]).withColumns(
        {"posts": F.col("posts") - 1, "sum": F.col("sum") - F.col("actual")}
    )
    regression = LinearRegression(
        labelCol="actual", regParam=RIDGE_PENALTY, solver="normal"
    )
    regression.fit(leave_one_out.select("actual", _features())).save(
        f"{model_dir}/regression"
    )


def predict(posts: DataFrame, model_dir: str) -> DataFrame:
    """Score ``examples`` with a saved model. A model trained on no posts predicts zero likes."""
    enriched = lookup(posts, _author_table(posts, model_dir).read(), ["uid"], "left")
    if files.glob_paths(posts.sparkSession, files.literal(f"{model_dir}/regression")):
        regression = LinearRegressionModel.load(f"{model_dir}/regression")
        scored = regression.transform(enriched.select("*", _features()))
    else:
        scored = enriched.withColumn("prediction", F.lit(0.0))
    predicted = F.round(F.greatest("prediction", F.lit(0.0)), DECIMALS)
    return scored.select("mid", "uid", "actual", predicted.alias("predicted"))


def _author_table(df: DataFrame, model_dir: str) -> Table:
    schema = {"uid": "bigint", "posts": "bigint", "sum": "double", "score": "double"}
    return Table(df.sparkSession, f"{model_dir}/authors", schema)


def _post_format_features() -> Column:
    hour_angle = F.hour("created_at") * (2 * math.pi / 24)
    features = [
        F.col("pictures") != "",
        F.col("urls") != "",
        F.col("app_source") != "",
        F.log1p(F.length("content")),
        F.log1p(F.array_size(topics(F.col("content_topics")))),
        F.sin(hour_angle),
        F.cos(hour_angle),
    ]
    return _numbers(features)


def _features() -> Column:
    """Build the feature vector. More posts shift weight from leaderboard score to author mean."""
    shrinkage = 1 / (F.coalesce("posts", F.lit(0)) + 1)
    is_ranked = F.isnotnull("score").cast("double")
    score = F.col("score")
    author_features = [
        F.col("sum") * shrinkage,
        shrinkage,
        is_ranked,
        score,
        is_ranked * shrinkage,
        score * shrinkage,
    ]
    return array_to_vector(F.concat(_numbers(author_features), "form")).alias(
        "features"
    )


def _numbers(columns: list[Column]) -> Column:
    return F.array(
        *[F.coalesce(column.cast("double"), F.lit(0.0)) for column in columns]
    )
