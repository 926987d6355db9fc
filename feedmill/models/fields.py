"""Predict a post's leaderboard field from its text, using naive Bayes over hashed terms."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text import terms

# Feature hashing fixes the model at this many weights per field, regardless of vocabulary size.
TERM_BUCKETS = 2**16
SMOOTHING = 0.1


def train(training_df: DataFrame, model_dir: str) -> bool:
    """Fit on ``content`` and ``field_name`` and save the model. Return False for empty input."""
    indexer = StringIndexer(
        inputCol="field_name", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_df)
    if not indexer.labels:
        return False
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted_field", labels=indexer.labels
        ),
    ]
    Pipeline(stages=stages).fit(_with_terms(indexer.transform(training_df))).save(
        model_dir
    )
    return True


def predict(posts: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_field`` using a saved model. Predictions depend only on ``content``."""
    scored = PipelineModel.load(model_dir).transform(_with_terms(posts))
    return scored.select(*posts.columns, "predicted_field")


def _with_terms(posts: DataFrame) -> DataFrame:
    return posts.withColumn("terms", terms(F.col("content")))
