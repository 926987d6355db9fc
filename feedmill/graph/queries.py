"""Entry points for follow graph jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics.ranks import get_primary_fields
from feedmill.graph.cascades import cascades
from feedmill.graph.communities import communities, compare_communities_to_fields
from feedmill.graph.components import components
from feedmill.graph.frontier import compute_leader_reach
from feedmill.graph.interactions import ties
from feedmill.graph.links import summarize_links, build_follow_links
from feedmill.graph.pagerank import influence
from feedmill.plans.parameters import DEFAULT_PERIOD, BoardPeriod
from feedmill.sources.dataset import Dataset
from feedmill.store.table import publish_to_scratch


def follow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fan and follow lists as one table of directed links, flagging mutual follows."""
    return publish_to_scratch(
        summarize_links(Dataset(spark, data_dir)["stored_edges"]), "links"
    )


def follow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank as an alternative influence measure to the leaderboard."""
    return influence(build_follow_links(Dataset(spark, data_dir)["stored_edges"]))


def follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the follow graph."""
    return components(build_follow_links(Dataset(spark, data_dir)["stored_edges"]))


def crawl_frontier(
    spark: SparkSession, data_dir: str, period: BoardPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find accounts reachable from board leaders via follows, flagging those still to be crawled."""
    dataset = Dataset(spark, data_dir)
    return compute_leader_reach(
        dataset["stored_edges"], dataset["stored_ranks"], period
    )


def follow_communities(
    spark: SparkSession, data_dir: str, period: BoardPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Detect each account's follow graph community and compare it with the leaderboard fields."""
    dataset = Dataset(spark, data_dir)
    assignments = communities(build_follow_links(dataset["stored_edges"]))
    return compare_communities_to_fields(
        assignments, get_primary_fields(dataset["stored_ranks"], period)
    )


def topic_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer who each author likely adopted each topic from, with the cascade's root and size."""
    dataset = Dataset(spark, data_dir)
    return cascades(
        dataset["stored_posts"], build_follow_links(dataset["stored_edges"])
    )


def interaction_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reply graph with each pair's interaction count, reciprocity and follow status."""
    dataset = Dataset(spark, data_dir)
    tables = [
        dataset[name] for name in ("stored_comments", "stored_posts", "stored_edges")
    ]
    return publish_to_scratch(ties(*tables), "ties")
