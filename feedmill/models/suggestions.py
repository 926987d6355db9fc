"""Suggest accounts to follow based on their popularity in an author's community.

An account's score for an author is its follower count in the author's community, plus a prior based
on its popularity among all authors. The score depends only on the community, so accounts are ranked
once per community, avoiding a cross join of authors and accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.extract.edges import FOLLOWS
from feedmill.graph.communities import communities
from feedmill.graph.links import build_follow_links
from feedmill.operators.lookup import explode_salts, salt_bucket_count, lookup
from feedmill.operators.ordering import top_n_per_group, numbered
from feedmill.sources.scratch import staged, stage_with_count

# Prior weight: the pseudo-count of community followers for an account that every author follows.
PRIOR_FOLLOWERS = 30

# One in this many of the authors' links is held out for evaluation.
HELD_OUT_ONE_IN = 5

# Authors are joined to rankings in blocks of this many positions.
BLOCK_SIZE = 16


def suggest_follows(links: DataFrame, authors: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` best followed accounts that each distinct ``uid`` does not yet follow.

    ``links`` is read several times, so stage it. An author who follows n accounts has at most n + 1
    ineligible candidates per ranking, so fetching that many extra keeps the result exact.
    """
    memberships = staged(communities(links), "communities")
    follow_counts = links.groupBy(F.col("follower").alias("uid")).count()
    author_depths, author_count = stage_with_count(
        authors.join(memberships.toDF("uid", "community"), "uid", "left")
        .join(follow_counts, "uid", "left")
        .select(
            "uid",
            "community",
            (F.coalesce("count", F.lit(0)) + top_n + 1).alias("depth"),
        ),
        "readers",
    )
    rankings = _build_rankings(links, memberships, author_depths, author_count)

    # Salt before exploding the block indices, since an author may follow millions of accounts.
    num_salts = salt_bucket_count(_block_index("depth") + 1)
    requested_blocks = (
        author_depths.withColumn("lane", explode_salts(num_salts))
        .repartition("uid", "lane")
        .select(
            "uid",
            "depth",
            F.explode(F.sequence("lane", _block_index("depth"), num_salts)).alias(
                "block"
            ),
            F.explode(F.array(_overall_ranking_key(), _community_ranking_key())).alias(
                "ranking"
            ),
        )
    )
    candidates = (
        lookup(
            requested_blocks,
            rankings.withColumn("block", _block_index("position")),
            ["ranking", "block"],
        )
        .filter("position <= depth AND followed != uid")
        .groupBy("uid", "followed")
        .agg(F.min("cost").alias("cost"))
        .join(links.toDF("uid", "followed"), ["uid", "followed"], "left_anti")
    )
    suggestions = top_n_per_group(
        candidates, ["uid"], ["cost", "followed"], top_n, "place"
    )
    return suggestions.selectExpr("uid", "place", "followed AS suggested_id")


def evaluate_suggestions(edges: DataFrame, top_n: int) -> DataFrame:
    """Suggest accounts for each author with a follow list, flagging held-out links as ``hit``."""
    authors = edges.filter(F.col("friendship") == FOLLOWS).select("uid").distinct()
    enriched_links = lookup(
        build_follow_links(edges),
        authors.selectExpr("uid AS follower", "uid"),
        ["follower"],
        "left",
    )
    # Apply the modulo before adding, since the sum of the raw ids could overflow.
    remainders = (
        F.col("follower") % HELD_OUT_ONE_IN + F.col("followed") % HELD_OUT_ONE_IN
    )
    is_held_out = F.isnotnull("uid") & (remainders % HELD_OUT_ONE_IN == 0)
    links = staged(
        enriched_links.select("follower", "followed", is_held_out.alias("hit")), "links"
    )
    return (
        suggest_follows(links.filter("NOT hit").drop("hit"), authors, top_n)
        .join(
            links.filter("hit").toDF("uid", "suggested_id", "hit"),
            ["uid", "suggested_id"],
            "left",
        )
        .selectExpr("uid", "place", "suggested_id", "hit IS NOT NULL AS hit")
    )


def _build_rankings(
    links: DataFrame, memberships: DataFrame, authors: DataFrame, author_count: int
) -> DataFrame:
    """Rank all followed accounts by prior, and each community's followed accounts by score."""
    followers = memberships.join(
        authors.selectExpr("uid AS node", "uid"), "node", "left"
    )
    follower_counts = (
        lookup(links, followers.withColumnRenamed("node", "follower"), ["follower"])
        .groupBy("followed", "community")
        .agg(F.count("*").alias("followers"), F.count("uid").alias("authors"))
    )
    priors = follower_counts.groupBy("followed").agg(
        (F.sum("authors") * (PRIOR_FOLLOWERS / max(author_count, 1))).alias("prior")
    )
    community_costs = lookup(follower_counts, priors, ["followed"]).select(
        _community_ranking_key(), "followed", -(F.col("prior") + F.col("followers"))
    )
    costs = priors.select(_overall_ranking_key(), "followed", -F.col("prior")).union(
        community_costs
    )
    return numbered(
        costs.toDF("ranking", "followed", "cost"),
        ["ranking"],
        ["cost", "followed"],
        "position",
    )


def _overall_ranking_key() -> Column:
    return F.lit("overall")


def _community_ranking_key() -> Column:
    return F.col("community").cast("string")


def _block_index(position_col: str) -> Column:
    return F.floor((F.col(position_col) - 1) / BLOCK_SIZE)
