"""Cursor pagination checks for comment pages: find complete threads and skippable pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.extract.comments import END_CURSOR, FIRST_CURSOR, parse_comment_pages
from feedmill.operators.chains import find_reachable_nodes
from feedmill.operators.lookup import lookup
from feedmill.schemas import CAPTURE_ORDER_COLUMNS
from feedmill.sources.scratch import staged

THREAD_KEY = ("depth", "parent_id")


def get_required_cursors(
    threads: DataFrame, pages: DataFrame, thread_key: Sequence[str]
) -> DataFrame:
    """Return each thread's first ``page_cursor`` and every cursor referenced by a parsed page.

    The first page is omitted only for threads known to be empty, according to ``may_have_answers``.
    """
    first_cursors = threads.filter("may_have_answers").selectExpr(
        *thread_key, f"{FIRST_CURSOR}L AS page_cursor"
    )
    return first_cursors.union(
        pages.filter(F.col("max_id") != END_CURSOR).select(*thread_key, "max_id")
    )


def trace_cursor_chains(pages: DataFrame) -> DataFrame:
    """Return one row per captured thread with its pagination outcome and resume cursor.

    Traversal starts at the first page and uses each cursor's latest valid capture. The outcome is
    ``complete`` at the end cursor, ``loop`` if a page is revisited, and ``broken`` if one is missing.
    """
    response = F.struct(
        *CAPTURE_ORDER_COLUMNS, "max_id", F.array_size("comments").alias("listed")
    )
    cursors = staged(
        parse_comment_pages(pages)
        .groupBy(*THREAD_KEY, F.col("page_cursor").alias("node"))
        .agg(F.max(F.when(F.isnull("problem"), response)).alias("page"))
        .selectExpr(
            *THREAD_KEY,
            "node",
            "page IS NOT NULL AS good",
            "page.listed",
            "page.max_id",
            f"nullif(page.max_id, {END_CURSOR}) AS next",
        ),
        "cursors",
    )
    valid_cursors = cursors.filter("good")
    visited = find_reachable_nodes(valid_cursors, THREAD_KEY, FIRST_CURSOR).withColumn(
        "visited", F.lit(True)
    )
    successors = valid_cursors.selectExpr(
        *THREAD_KEY, "node AS next", "true AS continues"
    )
    flagged_cursors = lookup(cursors, successors, [*THREAD_KEY, "next"], "left").join(
        visited, [*THREAD_KEY, "node"], "left"
    )

    # At most one visited page has no successor; in a loop, every visited page has one.
    is_last = F.col("visited") & F.isnull("continues")
    chains = flagged_cursors.groupBy(*THREAD_KEY).agg(
        F.count("visited").alias("pages"),
        F.sum(F.when(F.col("visited"), F.col("listed")).otherwise(0)).alias("comments"),
        F.count_if(F.col("good") & F.isnull("visited")).alias("unreached_pages"),
        F.max(F.when(is_last, F.col("node"))).alias("last_cursor"),
        F.max(F.when(is_last, F.col("max_id"))).alias("wanted"),
    )
    is_unstarted = F.col("pages") == 0
    is_complete = F.col("wanted").eqNullSafe(END_CURSOR)
    has_loop = ~is_unstarted & F.isnull("last_cursor")
    resume_cursor = F.when(is_unstarted, FIRST_CURSOR).when(
        ~is_complete, F.coalesce("wanted", "last_cursor")
    )
    return chains.select(
        *THREAD_KEY,
        F.when(is_complete, "complete")
        .when(has_loop, "loop")
        .otherwise("broken")
        .alias("outcome"),
        "pages",
        "comments",
        resume_cursor.alias("resume_cursor"),
        "unreached_pages",
    )


def find_skippable_pages(pages: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one row per valid, non-empty page, flagged if its first and last comments are stored.

    A resuming collector may skip such a page. ``lost_if_skipped`` counts the comments in between
    that would then never be stored.
    """
    ids = F.col("comments.id")
    comment_id = F.col("comment_id")
    summaries = staged(
        parse_comment_pages(pages)
        .filter(F.array_size("comments") > 0)
        .select(
            "capture_id",
            *THREAD_KEY,
            F.array_size(ids).cast("bigint").alias("listed"),
            F.get(ids, 0).alias("first_id"),
            F.try_element_at(ids, F.lit(-1)).alias("last_id"),
            F.array_distinct(ids).alias("ids"),
        ),
        "page-ids",
    )
    page_comments = summaries.withColumn("comment_id", F.explode("ids")).drop("ids")
    join_key = ["comment_id", *THREAD_KEY]
    stored_comments = (
        comments.select(*join_key).distinct().withColumn("known", F.lit(True))
    )

    def is_stored(id_col: str) -> Column:
        return F.count_if(F.col("known") & (comment_id == F.col(id_col))) > 0

    audited_pages = (
        lookup(page_comments, stored_comments, join_key, "left")
        .groupBy("capture_id", *THREAD_KEY, "listed")
        .agg(
            (is_stored("first_id") & is_stored("last_id")).alias("skippable"),
            F.count_if(comment_id.isNotNull() & F.isnull("known")).alias("unknown_ids"),
        )
    )
    lost_count = F.when(F.col("skippable"), F.col("unknown_ids")).otherwise(0)
    return audited_pages.withColumn("lost_if_skipped", lost_count)
