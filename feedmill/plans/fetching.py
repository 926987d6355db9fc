"""Build the queue of requests that the collector needs to finish its pending work."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.extract.boards import BOARD_PAGES, extract_field_names, parse_board_pages
from feedmill.extract.comments import parse_comment_pages
from feedmill.extract.edges import parse_edge_pages
from feedmill.extract.feeds import get_feed_error
from feedmill.plans import awaiting, worklists
from feedmill.plans.cursors import THREAD_KEY, get_required_cursors
from feedmill.plans.parameters import DATED_STAGES, POST_STAGE, DateRange
from feedmill.plans.progress import board_progress, compute_list_progress
from feedmill.schemas import BOARD_KEY, FEED_KEY, REQUEST_KEYS
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import staged
from feedmill.store.warehouse import Store


def build_pending_requests(
    captures: Dataset,
    store: Store,
    authors: DataFrame,
    date_range: DateRange,
    edge_quota: int,
) -> DataFrame:
    """Return one row per pending request, as a JSON object of its ``source_table`` key columns.

    Includes missing pages of incomplete boards and lists, missing profiles and post bodies, the next
    chunk of each incomplete feed, comment pages referenced by another page, and failed requests.
    Feeds and threads in ``date_range`` are also started for the distinct ``authors``. Alternating
    collection and loading until the queue is empty leaves none of these authors pending.
    """
    pending_work = worklists.get_pending_authors_by_stage(
        authors, store.completions(), DATED_STAGES, date_range
    )
    pending_work = staged(pending_work, "pending-work")
    feeds = date_range.feeds_of(pending_work.filter(F.col("stage") == POST_STAGE))
    feed_pages = captures["feed_pages"]
    profile_pages = captures["profile_pages"]
    requested_uids = authors.select("uid").union(profile_pages.select("uid")).distinct()
    threads = worklists.get_pending_threads(pending_work, store, date_range)
    requests_by_table = {
        "board_pages": _pending_board_pages(captures["board_pages"], store.ranks()),
        "profile_pages": awaiting.find_missing_profiles(
            requested_uids, profile_pages, store.profiles()
        ),
        "edge_pages": _pending_list_pages(
            captures["edge_pages"], store.edges(), edge_quota
        ),
        "feed_pages": _pending_feed_pages(feed_pages, feeds),
        "long_texts": awaiting.find_posts_missing_body(
            feed_pages, captures["long_texts"], store.posts()
        ),
        "comment_pages": _pending_comment_pages(captures["comment_pages"], threads),
    }
    queues = [
        df.select(*REQUEST_KEYS[table])
        .distinct()
        .select(F.lit(table), F.to_json(F.struct("*")))
        for table, df in requests_by_table.items()
    ]
    return reduce(DataFrame.union, queues).toDF("source_table", "request")


def _pending_board_pages(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    known_boards = (
        extract_field_names(pages).select(*BOARD_KEY).union(pages.select(*BOARD_KEY))
    )
    known_boards = known_boards.union(ranks.select(*BOARD_KEY))
    complete_boards = board_progress(ranks).filter("complete")
    required_pages = known_boards.distinct().withColumn(
        "page", _explode_page_range(F.lit(1), F.lit(BOARD_PAGES))
    )
    missing_pages = _find_unfulfilled_requests(
        required_pages, parse_board_pages(pages), "board_pages"
    )
    return missing_pages.join(complete_boards, list(BOARD_KEY), "left_anti")


def _pending_list_pages(pages: DataFrame, edges: DataFrame, quota: int) -> DataFrame:
    parsed_pages = staged(parse_edge_pages(pages).drop("body", "users"), "list-pages")
    required_pages = compute_list_progress(edges, parsed_pages, quota).withColumns(
        {
            "layout": F.lit("json"),
            "page": _explode_page_range(F.col("next_page"), F.col("last_page")),
        }
    )
    return _find_unfulfilled_requests(required_pages, parsed_pages, "edge_pages")


def _pending_feed_pages(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    required_pages = awaiting.find_incomplete_feeds(
        feeds.union(pages.select(*FEED_KEY)).distinct(), pages
    )
    return _find_unfulfilled_requests(
        required_pages, pages.withColumn("problem", get_feed_error()), "feed_pages"
    )


def _pending_comment_pages(pages: DataFrame, threads: DataFrame) -> DataFrame:
    parsed_pages = staged(
        parse_comment_pages(pages).drop("body", "comments"), "comment-pages"
    )
    return _find_unfulfilled_requests(
        get_required_cursors(threads, parsed_pages, THREAD_KEY),
        parsed_pages,
        "comment_pages",
    )


def _explode_page_range(first_page: Column, last_page: Column) -> Column:
    return F.explode(F.sequence(first_page, last_page))


def _find_unfulfilled_requests(
    required_pages: DataFrame, parsed_pages: DataFrame, source_table: str
) -> DataFrame:
    """Return the required or previously attempted requests that have no valid capture."""
    request_key = REQUEST_KEYS[source_table]
    return (
        parsed_pages.selectExpr(*request_key, "problem IS NULL AS good")
        .union(required_pages.selectExpr(*request_key, "false"))
        .groupBy(*request_key)
        .agg(F.bool_or("good").alias("good"))
        .filter("NOT good")
    )
