"""Unsupervised topic modelling of posts by clustering in a latent semantic space.

A single post is too short to capture term co-occurrence, so posts are pooled by author for training
(Mehrotra et al., 2013). A truncated SVD of the author vectors preserves co-occurring terms and
removes noise. Themes are clusters of author vectors in that space, and each post is then expressed
as a combination of the cluster centroids.
"""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.binding import with_columns_no_pushdown
from feedmill.functions.text import terms
from feedmill.models.subspace import compute_truncated_svd, project_vectors
from feedmill.operators.ordering import top_n_per_group
from feedmill.operators.sizing import repartition_small_input
from feedmill.session import run_concurrently
from feedmill.sources.scratch import staged, stage_with_count
from feedmill.store.current import current_posts

# Terms are hashed into this many buckets, which bounds the model size without dropping any terms.
TERM_BUCKETS = 1 << 16
TOP_WORD_COUNT = 8

TOLERANCE = 1e-3
SEED = 1

# A k-means run may merge two themes and split a third, so keep the lowest-cost of several runs.
CLUSTERING_RUNS = 6

# Spark's k-means requires an iteration limit. This one is high enough that only tolerance applies.
_UNLIMITED = 2**31 - 1


def author_themes(
    posts: DataFrame, num_themes: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit ``num_themes`` themes and return one row per author and theme.

    ``share`` is the theme's mean weight in the author's ``posts`` with text, so an author's shares
    sum to 1. ``main_words`` holds the theme's most distinctive terms, separated by spaces. Themes
    are numbered by descending author count; if there are too few authors, the unused themes have
    zero share and no words. Training uses all posts and runs until convergence within ``tolerance``.
    """
    texts = repartition_small_input(current_posts(posts, "uid", "content"), "mid")
    documents, document_count = stage_with_count(
        with_columns_no_pushdown(texts, {"terms": terms(F.col("content"))})
        .filter("size(terms) > 0")
        .select("uid", "terms", F.transform("terms", _bucket).alias("indices")),
        "documents",
    )
    if not document_count:
        return documents.selectExpr(
            "uid", "0 AS theme", "'' AS main_words", "0D AS share", "0L AS posts"
        )

    author_vectors, idf = _pooled(documents)
    components = compute_truncated_svd(
        author_vectors, TERM_BUCKETS, num_themes, tolerance, SEED
    ).directions
    centroids = _fit_centroids(
        project_vectors(author_vectors, components, "point"), num_themes, tolerance
    )
    loadings = idf[:, None] * components @ np.linalg.pinv(centroids)
    mixtures = staged(
        _with_theme_mixture(documents, loadings, num_themes), "theme-mixes"
    )
    top_words = _top_words(mixtures, len(centroids)) + [""] * (
        num_themes - len(centroids)
    )
    mean_mixture = F.array(*[F.avg(F.col("mix")[theme]) for theme in range(num_themes)])
    return (
        mixtures.groupBy("uid")
        .agg(mean_mixture.alias("mix"), F.count("*").alias("posts"))
        .select("uid", F.posexplode("mix").alias("theme", "share"), "posts")
        .withColumn("main_words", F.get(F.lit(top_words), "theme"))
        .select("uid", "theme", "main_words", "share", "posts")
    )


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")


def _pooled(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return each author's TF-IDF vector and each bucket's IDF.

    The vectors are L2-normalised so that a few prolific authors do not dominate the themes.
    """
    term_counts = documents.select("uid", F.explode("indices").alias("bucket"))
    term_counts = staged(term_counts.groupBy("uid", "bucket").count(), "term-uses")
    author_count = term_counts.select("uid").distinct().count()
    idf = F.log((author_count + 1) / F.count("*")).alias("rarity")
    bucket_idf = staged(term_counts.groupBy("bucket").agg(idf), "rarities")
    tf_idf = term_counts.join(F.broadcast(bucket_idf), "bucket").selectExpr(
        "uid", "bucket", "(1 + ln(count)) * rarity AS weight"
    )
    author_vectors = (
        repartition_small_input(tf_idf, "uid")
        .groupBy("uid")
        .agg(
            F.expr("collect_list(struct(bucket, weight)) AS cells"),
            F.expr("sqrt(sum(weight * weight)) AS norm"),
        )
        .selectExpr(
            "cells.bucket AS indices",
            "transform(cells.weight, x -> x / norm) AS values",
        )
    )
    buckets, idf_values = map(np.asarray, bucket_idf.toArrow().columns)
    return staged(author_vectors, "pools"), np.bincount(
        buckets, idf_values, TERM_BUCKETS
    )


def _fit_centroids(embeddings: DataFrame, k: int, tolerance: float) -> np.ndarray:
    """Cluster the L2-normalised points and return up to ``k`` centroids, largest cluster first."""
    vectors = embeddings.select(array_to_vector("point").alias("point"))
    points = Normalizer(inputCol="point", outputCol="features").transform(vectors)
    points = staged(points.select("features"), "pool-points")

    def fit_kmeans(seed: int) -> tuple[float, np.ndarray]:
        model = KMeans(k=max(k, 2), tol=tolerance, maxIter=_UNLIMITED, seed=seed).fit(
            points
        )
        centroids = np.array(model.clusterCenters())
        sizes = np.array(model.summary.clusterSizes[: len(centroids)])
        return (
            model.summary.trainingCost,
            centroids[np.argsort(-sizes, kind="stable")[:k]],
        )

    runs = [partial(fit_kmeans, SEED + i) for i in range(CLUSTERING_RUNS)]
    return min(
        run_concurrently(embeddings.sparkSession, *runs), key=lambda result: result[0]
    )[1]


def _with_theme_mixture(
    documents: DataFrame, loadings: np.ndarray, num_themes: int
) -> DataFrame:
    """Compute each post's ``mix``: normalised squared positive coefficients, or uniform if none."""
    num_fitted = loadings.shape[1]
    vectors = documents.withColumn("values", F.expr("array_repeat(1D, size(indices))"))
    squares = F.transform(
        "mix", lambda coefficient: F.greatest(coefficient, F.lit(1e-9)) ** 2
    )
    df = with_columns_no_pushdown(
        project_vectors(vectors, loadings, "mix"), {"squares": squares}
    )
    df = with_columns_no_pushdown(
        df, {"total": F.expr("aggregate(squares, 0D, (sum, x) -> sum + x)")}
    )
    mixture_expr = f"concat(transform(squares, x -> x / total), array_repeat(0D, {num_themes - num_fitted})) AS mix"
    return df.selectExpr("uid", "terms", mixture_expr)


def _top_words(mixtures: DataFrame, num_themes: int) -> list[str]:
    """Return each theme's top terms by theme weight, discounting terms common to all themes."""
    sums = F.array(*[F.sum(F.col("mix")[theme]) for theme in range(num_themes)])
    term_weights = (
        mixtures.select(F.explode("terms").alias("term"), "mix")
        .groupBy("term")
        .agg(sums.alias("sums"), F.count("*").alias("posts"))
        .select("term", "posts", F.posexplode("sums").alias("theme", "weight"))
    )
    order_cols = [F.desc(F.expr("weight * weight / posts")), "term"]
    top_terms = (
        top_n_per_group(term_weights, ["theme"], order_cols, TOP_WORD_COUNT, "place")
        .orderBy("place")
        .collect()
    )
    return [
        " ".join(row.term for row in top_terms if row.theme == theme)
        for theme in range(num_themes)
    ]
