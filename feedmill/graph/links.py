"""Build a directed follow graph from fan and follow lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.extract.edges import FANS, FOLLOWS


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("friendship").isin(FANS, FOLLOWS))
        .filter("id != uid")
        .selectExpr(
            f"if(friendship = '{FANS}', id, uid) AS follower",
            f"if(friendship = '{FANS}', uid, id) AS followed",
            "friendship",
            "crawled_at",
        )
    )


def build_follow_links(edges: DataFrame) -> DataFrame:
    """Return distinct (``follower``, ``followed``) pairs, excluding self-loops."""
    return _to_directed_edges(edges).select("follower", "followed").distinct()


def summarize_links(edges: DataFrame) -> DataFrame:
    """Return each link with its source list types, first-seen time and a ``mutual`` flag.

    Both directions of a pair are aggregated in the same group to avoid a self-join.
    """

    def aggregate_direction(ascending: bool) -> Column:
        def mask_by_direction(name: str) -> Column:
            return F.when(
                (F.col("follower") < F.col("followed")) == ascending, F.col(name)
            )

        min_is_fan = F.min(mask_by_direction("is_fan"))
        max_is_fan = F.max(mask_by_direction("is_fan"))
        seen_in = (
            F.when(min_is_fan != max_is_fan, "both")
            .when(min_is_fan, FANS)
            .otherwise(FOLLOWS)
        )
        return F.struct(
            F.col("low" if ascending else "high").alias("follower"),
            F.col("high" if ascending else "low").alias("followed"),
            seen_in.alias("seen_in"),
            F.min(mask_by_direction("crawled_at")).alias("first_seen"),
        )

    endpoint_columns = ("follower", "followed")
    pairs = (
        _to_directed_edges(edges)
        .withColumns(
            {
                "low": F.least(*endpoint_columns),
                "high": F.greatest(*endpoint_columns),
                "is_fan": F.col("friendship") == FANS,
            }
        )
        .groupBy("low", "high")
        .agg(
            aggregate_direction(True).alias("up"),
            aggregate_direction(False).alias("down"),
        )
    )
    is_mutual = F.isnotnull("up.first_seen") & F.isnotnull("down.first_seen")
    links = pairs.select(F.inline(F.array("up", "down")), is_mutual.alias("mutual"))
    return links.filter(F.isnotnull("first_seen"))


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each link in both directions, with the first two columns as ``node`` and ``neighbour``."""
    src, dst, *other_columns = links.columns
    directions = [
        f"named_struct('node', {a}, 'neighbour', {b})"
        for a, b in ((src, dst), (dst, src))
    ]
    return links.selectExpr(f"inline(array({', '.join(directions)}))", *other_columns)
