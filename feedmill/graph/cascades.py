"""Topic propagation through the follow graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text import topics
from feedmill.operators.lookup import lookup
from feedmill.sources.scratch import staged, stage_with_count
from feedmill.store.current import current_posts


def cascades(posts: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per topic and adopting author, with the likely source of the adoption.

    ``exposures`` counts the followed accounts that used the topic earlier, and ``source_uid`` is
    the latest of them to adopt it. ``origin_uid`` is the root of the source chain, ``generation``
    is the number of hops to it, and ``cascade_size`` counts the topic's authors with that root.
    """
    adoptions = (
        current_posts(posts, "uid", "created_at", "content_topics")
        .withColumn("topic", F.explode(topics(F.col("content_topics"))))
        .groupBy("topic", "uid")
        .agg(F.min("created_at").alias("adopted_at"))
    )
    adoptions = staged(adoptions, "adoptions")
    sources = staged(_find_adoption_sources(adoptions, links), "sources")
    with_origins = (
        adoptions.join(sources, ["topic", "uid"], "left")
        .join(_find_cascade_roots(sources), ["topic", "uid"], "left")
        .fillna({"exposures": 0, "generation": 0})
        .withColumn("origin_uid", F.coalesce("origin_uid", "uid"))
    )
    with_origins = staged(with_origins, "cascades")
    cascade_sizes = with_origins.groupBy("topic", "origin_uid").count()
    with_sizes = lookup(
        with_origins, cascade_sizes, ["topic", "origin_uid"], sizes=cascade_sizes
    )
    return with_sizes.selectExpr(*with_origins.columns, "count AS cascade_size")


def _find_adoption_sources(adoptions: DataFrame, links: DataFrame) -> DataFrame:
    """Find the exposure count and likely source of each adoption with a prior exposure.

    Each link is joined to the topics of whichever endpoint has fewer, which avoids multiplying a
    popular account's many topics by its many followers.
    """
    topic_counts = adoptions.groupBy("uid").count()
    for endpoint in ("follower", "followed"):
        links = lookup(
            links, topic_counts.toDF(endpoint, f"{endpoint}_topics"), [endpoint]
        )
    links = links.selectExpr(
        "follower",
        "if(follower_topics <= followed_topics, follower, followed) AS uid",
        "if(follower_topics <= followed_topics, followed, follower) AS other",
    )
    candidates = staged(links, "links").join(adoptions, "uid")
    shared_topics = lookup(
        candidates, adoptions.toDF("topic", "other", "other_at"), ["topic", "other"]
    )
    exposures = shared_topics.filter(
        "if(uid = follower, other_at < adopted_at, adopted_at < other_at)"
    )
    source = F.expr("if(uid = follower, other, uid)")
    recency_key = F.struct(F.least("adopted_at", "other_at"), F.bitwise_not(source))
    return (
        exposures.groupBy("topic", "follower")
        .agg(F.count("*"), F.max_by(source, recency_key))
        .toDF("topic", "uid", "exposures", "source_uid")
    )


def _find_cascade_roots(sources: DataFrame) -> DataFrame:
    """Find the root of each source chain by pointer doubling, in a logarithmic number of jobs."""
    state = sources.selectExpr(
        "topic", "uid", "source_uid AS origin_uid", "1 AS generation"
    )
    changed = True
    while changed:
        ancestors = state.toDF("topic", "origin_uid", "beyond", "steps")
        next_state = lookup(
            state, ancestors, ["topic", "origin_uid"], "left"
        ).selectExpr(
            "topic",
            "uid",
            "coalesce(beyond, origin_uid) AS origin_uid",
            "generation + coalesce(steps, 0) AS generation",
            "steps",
        )
        next_state, changed = stage_with_count(
            next_state, "origins", where="steps IS NOT NULL"
        )
        state = next_state.drop("steps")
    return state
