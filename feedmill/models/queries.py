"""Training and scoring queries over a data directory. Models are saved in the scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.analytics.ranks import get_primary_fields
from feedmill.functions.times import to_calendar_date
from feedmill.models import fields, likes
from feedmill.models.segments import segments
from feedmill.models.suggestions import evaluate_suggestions
from feedmill.models.themes import author_themes
from feedmill.operators.lookup import lookup
from feedmill.plans.parameters import DEFAULT_DAYS, DEFAULT_PERIOD, BoardPeriod
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import new_scratch_path, staged
from feedmill.store.current import current_posts, estimate_posts_per_author


def like_count_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_DAYS.start
) -> DataFrame:
    """Train on posts created before ``cutoff`` and predict likes for the later posts."""
    dataset = Dataset(spark, data_dir)
    model_dir = new_scratch_path(spark, "like-model")
    examples = staged(likes.examples(dataset["stored_posts"]), "examples")
    is_training = to_calendar_date("created_at") < cutoff
    likes.train(
        examples.filter(is_training), dataset["stored_ranks"], cutoff, model_dir
    )
    return likes.predict(examples.filter(~is_training), model_dir)


def post_field_classifier(
    spark: SparkSession,
    data_dir: str,
    period: BoardPeriod = DEFAULT_PERIOD,
    cutoff: date = DEFAULT_DAYS.start,
) -> DataFrame:
    """Train on ranked authors' posts before ``cutoff`` and predict the field of all other posts."""
    dataset = Dataset(spark, data_dir)
    model_dir = new_scratch_path(spark, "field-model")
    stored = dataset["stored_posts"]
    labels = get_primary_fields(dataset["stored_ranks"], period)
    texts = current_posts(stored, "uid", "created_at", "content").filter(
        "content != ''"
    )
    posts = staged(
        lookup(texts, labels, ["uid"], "left", estimate_posts_per_author(stored)),
        "texts",
    )
    is_training = (to_calendar_date("created_at") < cutoff) & F.isnotnull("field_name")
    if fields.train(posts.filter(is_training), model_dir):
        predictions = fields.predict(posts.filter(~is_training), model_dir)
    else:
        predictions = posts.withColumn("predicted_field", F.lit(None).cast("string"))
    return predictions.selectExpr(
        "mid", "uid", "field_name AS actual_field", "predicted_field"
    )


def commenter_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster commenters by their fan, follow and post counts."""
    return segments(Dataset(spark, data_dir)["stored_comments"], count)


def follow_suggestions(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Suggest the accounts each author is most likely to follow, evaluated on held-out links."""
    return evaluate_suggestions(Dataset(spark, data_dir)["stored_edges"], count)


def post_theme_model(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Return the stored posts' themes, their top words and each author's theme distribution."""
    return author_themes(Dataset(spark, data_dir)["stored_posts"], count)
