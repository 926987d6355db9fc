"""PageRank over the follow graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.lookup import (
    explode_salts,
    assign_salt,
    salt_bucket_count,
    lookup,
)
from feedmill.operators.sizing import get_broadcast_threshold
from feedmill.sources.scratch import checkpoint_with_metric, staged, stage_with_count

DAMPING = 0.85
ITERATIONS = 20
SCORE_BYTES = 64


def influence(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return each linked account's in-degree (``fans``) and PageRank score (``influence``).

    Scores sum to 1. Each is tracked as the contributions from incoming links plus a uniform base
    score. The base score spreads the unpropagated rank mass evenly across accounts, which handles
    both teleportation and dangling nodes (accounts that follow nobody).
    """
    links = staged(links, "links")
    endpoints = links.selectExpr("follower AS account_id", "true AS follows").union(
        links.selectExpr("followed", "false")
    )
    accounts, account_count = stage_with_count(
        endpoints.groupBy("account_id")
        .agg(
            F.count_if("follows").alias("follows"),
            F.count_if(~F.col("follows")).alias("fans"),
        )
        .withColumn("lanes", salt_bucket_count(F.col("follows"))),
        "accounts",
    )
    # Partition and persist the links once so that iterations only shuffle or broadcast scores.
    salted_links = _build_salted_links(links, accounts).persist()
    broadcast_scores = account_count * SCORE_BYTES <= get_broadcast_threshold(
        links.sparkSession
    )
    try:
        contributions = accounts.selectExpr(
            "account_id", "lanes", "0D AS inflow"
        ).limit(0)
        base_score = 1 / max(account_count, 1)
        for _ in range(iterations if account_count else 0):
            contributions, propagated_mass = checkpoint_with_metric(
                _propagate_scores(
                    salted_links, contributions, base_score, broadcast_scores
                ),
                F.sum("inflow"),
            )
            base_score = (1 - propagated_mass) / account_count
    finally:
        salted_links.unpersist()
    return accounts.join(contributions.drop("lanes"), "account_id", "left").select(
        "account_id",
        "fans",
        (F.coalesce("inflow", F.lit(0.0)) + base_score).alias("influence"),
    )


def _build_salted_links(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each link's damped weight (``share``), salting high-degree followers to reduce skew."""
    out_degrees = accounts.selectExpr(
        "account_id AS follower", "follows AS count", "lanes"
    )
    in_degrees = accounts.selectExpr("account_id AS followed", "fans AS count", "lanes")
    weighted_links = lookup(links, out_degrees, ["follower"], sizes=out_degrees).select(
        "follower",
        assign_salt(["followed"], F.col("lanes")).alias("lane"),
        "followed",
        (DAMPING / F.col("count")).alias("share"),
    )
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lookup(weighted_links, in_degrees.drop("count"), ["followed"], sizes=in_degrees)
        .repartition(num_partitions, "follower", "lane")
        .sortWithinPartitions("follower", "lane")
    )


def _propagate_scores(
    salted_links: DataFrame,
    contributions: DataFrame,
    base_score: float,
    broadcast_scores: bool,
) -> DataFrame:
    scores = contributions.select(
        F.col("account_id").alias("follower"),
        explode_salts(F.col("lanes")).alias("lane"),
        "inflow",
    )
    link_contribution = (F.coalesce("inflow", F.lit(0.0)) + base_score) * F.col("share")
    return (
        salted_links.join(
            F.broadcast(scores) if broadcast_scores else scores,
            ["follower", "lane"],
            "left",
        )
        .groupBy(F.col("followed").alias("account_id"), "lanes")
        .agg(F.sum(link_contribution).alias("inflow"))
    )
