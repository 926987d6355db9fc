"""Current rows of the stored tables.

The tables are append-only, so a key may have been stored several times. Its current row is the one
crawled last. Ask only for the columns you need: they all travel through the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.operators.lookup import estimate_key_counts
from feedmill.operators.picking import latest
from feedmill.operators.sieve import bloom_filter_rows
from feedmill.schemas import COMMENTS_L1, EDGES, LEADERBOARD, POSTS


def get_current_rows(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """The key and the given columns of each key's current row; all columns if none is given."""
    wanted = dict.fromkeys([*key, *columns] if columns else rows.columns)
    # Keys are never null, but a join on them adds this filter. With it on every branch of a plan,
    # the branches are equal and share one shuffle.
    keyed = rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
    narrow = keyed.selectExpr(*dict.fromkeys([*wanted, "crawled_at"]))
    return latest(narrow, key, ["crawled_at"]).selectExpr(*wanted)


def get_current_ranks(ranks: DataFrame, *columns: str) -> DataFrame:
    """One row per board and author."""
    return get_current_rows(ranks, LEADERBOARD.key, columns)


def get_current_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """One row per list and listed account."""
    return get_current_rows(edges, EDGES.key, columns)


def current_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per ``mid``."""
    return get_current_rows(posts, POSTS.key, columns)


def get_current_comments(comments: DataFrame, *columns: str) -> DataFrame:
    """One row per ``comment_id``, at whatever depth it was last stored."""
    return get_current_rows(comments, COMMENTS_L1.key, columns)


def get_first_level_comments(comments: DataFrame, *columns: str) -> DataFrame:
    """The current rows at depth 1, with their parent's id named ``mid``."""
    current = get_current_comments(comments, "depth", "parent_id", *columns)
    return current.filter("depth = 1").selectExpr(
        "comment_id", "parent_id AS mid", *columns
    )


def get_versions_for_keys(
    rows: DataFrame, some: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Rows that include every version of the keys in ``some``, which is a part of them.

    A filter on anything but the key cannot run before the current rows are found, because a newer
    version may no longer meet it. Narrow the table with this, and apply the filter afterwards.
    """
    return bloom_filter_rows(rows, some, key)


def get_comment_versions_by_parent(
    comments: DataFrame, parents: DataFrame, depth: int
) -> DataFrame:
    """``histories_of`` the comments ever stored at a depth under ``parents``, a column of ids."""
    level = comments.filter(f"depth = {depth}")
    children = bloom_filter_rows(level, parents.toDF("parent_id"), ["parent_id"])
    return get_versions_for_keys(comments, children, COMMENTS_L1.key)


def estimate_comments_per_post(comments: DataFrame) -> DataFrame:
    """Lookup sizes by ``mid``, estimated from the stored rows without finding the current ones."""
    on_posts = comments.filter("depth = 1").selectExpr("comment_id", "parent_id AS mid")
    return estimate_key_counts(on_posts, ["mid"], "comment_id")


def estimate_posts_per_author(posts: DataFrame) -> DataFrame:
    """Lookup sizes by ``uid``, estimated from the stored rows without finding the current ones."""
    return estimate_key_counts(posts, ["uid"], "mid")
