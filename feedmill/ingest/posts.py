"""Load feed items and their bodies into the posts table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.bodies import (
    BODY_FIELDS,
    get_first_valid_bodies,
    parse_long_texts,
    with_body_fields,
)
from feedmill.extract.feeds import is_post, get_item_rejection_reason, extract_item_rows
from feedmill.extract.records import RECORD_ARRIVAL_ORDER
from feedmill.ingest.stage import (
    WAITING,
    LoadedStage,
    compute_author_outcomes,
    count_rows_by_author,
    fill_missing_outcomes,
    describe_attempted_requests,
    describe_required_requests,
)
from feedmill.operators.lookup import lookup
from feedmill.operators.picking import earliest
from feedmill.operators.sieve import bloom_filter_rows
from feedmill.plans.parameters import POST_STAGE, DateRange
from feedmill.plans.progress import classify_chunks, get_next_chunks
from feedmill.plans.worklists import get_pending_authors
from feedmill.schemas import CAPTURE_ORDER_COLUMNS, POST_FIELDS, POSTS, REQUEST_KEYS
from feedmill.session import run_concurrently
from feedmill.sources.scratch import staged
from feedmill.store.moves import NEW_KEYS
from feedmill.store.rejects import format_failed_captures, format_rejected_records
from feedmill.store.warehouse import Store

# Post columns that come from the feed item.
FEED_FIELDS = tuple(name for name in POST_FIELDS if name not in BODY_FIELDS)


def load_posts(
    store: Store,
    feed_pages: DataFrame,
    long_texts: DataFrame,
    authors: DataFrame,
    days: DateRange,
) -> LoadedStage:
    """Append new posts from the feeds captured for the pending authors and the given date range.

    Each post is its earliest valid item joined to its earliest valid body. An item without a body
    is quarantined and its author is not marked complete, so the post is loaded once the body
    arrives. Completion also requires every feed chunk up to an empty or repeated one.
    """
    pending_authors = get_pending_authors(
        authors, store.completions(), POST_STAGE, days
    )
    pages = bloom_filter_rows(
        feed_pages.filter(days.matches()), pending_authors, ["uid"]
    )
    pages = lookup(pages, pending_authors, ["uid"], "left_semi")
    items = staged(
        extract_item_rows(pages, keep_empty=True).withColumn(
            "defect", F.when(is_post(), get_item_rejection_reason())
        ),
        "feed-items",
    )
    with store.exclusive(POSTS) as locked_store:
        added, outcomes = _store_items(locked_store, items, long_texts, pending_authors)
    return LoadedStage(POST_STAGE, added, count_rows_by_author(added), outcomes, days)


def _store_items(
    store: Store, items: DataFrame, long_texts: DataFrame, pending_authors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append new posts, parsing only their bodies. Return the added rows and author outcomes."""
    valid_items = items.filter(is_post() & F.isnull("defect")).select(
        *FEED_FIELDS, *RECORD_ARRIVAL_ORDER
    )
    deduplicated = earliest(valid_items, POSTS.key, RECORD_ARRIVAL_ORDER)
    new_items = staged(store.unstored(POSTS, deduplicated), "new-items")
    matched_texts = lookup(
        bloom_filter_rows(long_texts, new_items, ["mid"]),
        new_items.select("mid", "uid"),
        ["mid"],
    )
    bodies = staged(
        parse_long_texts(matched_texts).withColumn(
            "body", F.when(F.isnotnull("problem"), F.col("body"))
        ),
        "post-bodies",
    )

    items_with_body = with_body_fields(
        new_items.join(get_first_valid_bodies(bodies), "mid")
    )
    new_posts = items_with_body.selectExpr(*POST_FIELDS, "fetched_at AS crawled_at")
    mids_with_body = bodies.filter(F.isnull("problem")).select("mid").distinct()
    items_missing_body = new_items.join(mids_with_body, "mid", "left_anti").withColumn(
        "defect", F.lit("missing_body")
    )
    requests = (
        describe_attempted_requests(items, "uid", "page", "chunk")
        .union(
            describe_required_requests(
                _get_pending_feed_chunks(items), "uid", "page", "chunk"
            )
        )
        .union(describe_required_requests(new_items, "uid", "mid"))
        .union(describe_attempted_requests(bodies, "uid", "mid"))
    )
    added, outcomes, _ = run_concurrently(
        store.spark,
        lambda: store.table(POSTS).append(new_posts, NEW_KEYS),
        lambda: staged(
            fill_missing_outcomes(
                pending_authors, compute_author_outcomes(requests), WAITING
            ),
            "outcomes",
        ),
        lambda: store.quarantine(
            format_failed_captures("feed_pages", items),
            format_rejected_records("feed_pages", items, FEED_FIELDS),
            format_rejected_records("feed_pages", items_missing_body, FEED_FIELDS),
            format_failed_captures("long_texts", bodies),
        ),
    )
    return added, outcomes


def _get_pending_feed_chunks(items: DataFrame) -> DataFrame:
    """Return the next chunk of each unfinished feed, using extracted items to avoid reparsing."""
    first_mid = F.min_by("mid", F.when(is_post(), F.col("position")))
    captures = (
        items.filter(F.isnull("problem"))
        .groupBy(*REQUEST_KEYS["feed_pages"], *CAPTURE_ORDER_COLUMNS)
        .agg(
            (F.count("position") == 0).alias("empty"), F.array(first_mid).alias("mids")
        )
    )
    return get_next_chunks(classify_chunks(captures)).filter("NOT ended")
