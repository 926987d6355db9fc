"""Keep the forward, comment and like counters of posts up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.extract.feeds import is_post, extract_item_rows
from feedmill.extract.records import RECORD_ARRIVAL_ORDER
from feedmill.operators.novelty import prefilter_by_batch_keys
from feedmill.operators.picking import latest
from feedmill.schemas import POST_COUNTERS, POSTS
from feedmill.sources.scratch import staged
from feedmill.store.current import current_posts
from feedmill.store.table import Table
from feedmill.store.warehouse import ACCESS_BY_KEY, Store

IDENTITY_COLUMNS = ("uid", "created_at")
COUNTER_SNAPSHOT_COLUMNS = (*POST_COUNTERS, "crawled_at")


def get_counter_table(spark: SparkSession, path: str) -> Table:
    """Return the counter table, which has one row per post.

    ``action`` records the result of the latest merge: kept, updated or inserted.
    """
    columns = {
        name: POSTS.columns[name]
        for name in ("mid", *IDENTITY_COLUMNS, *COUNTER_SNAPSHOT_COLUMNS)
    }
    return Table(
        spark, path, columns | {"action": "string"}, required=("mid", "crawled_at")
    )


def get_latest_counters(feed_pages: DataFrame) -> DataFrame:
    """Return the latest captured counters for each post, with the fetch time as ``crawled_at``."""
    fields = ("mid", "pinned", "screen_name", "created_at", *POST_COUNTERS)
    items = extract_item_rows(feed_pages, fields).filter(
        is_post() & F.isnotnull("screen_name") & F.isnotnull("created_at")
    )
    latest_items = latest(
        items.select("mid", *IDENTITY_COLUMNS, *POST_COUNTERS, *RECORD_ARRIVAL_ORDER),
        POSTS.key,
        RECORD_ARRIVAL_ORDER,
    )
    return latest_items.withColumnRenamed("fetched_at", "crawled_at")


def refresh_counters(store: Store, feed_pages: DataFrame) -> DataFrame:
    """Update posts written to the store whose counters were captured after their latest crawl.

    Never inserts posts or modifies older crawls and earlier tables. Returns the updated values.
    """
    latest_counters = staged(
        get_latest_counters(feed_pages).select("mid", *COUNTER_SNAPSHOT_COLUMNS),
        "readings",
    )
    with store.written().exclusive(POSTS) as locked_store:
        versions = prefilter_by_batch_keys(
            locked_store.around(ACCESS_BY_KEY[POSTS.family], latest_counters),
            latest_counters,
            POSTS.key,
        )
        latest_crawls = versions.groupBy("mid").agg(F.max("crawled_at").alias("as_of"))
        updates = latest_counters.join(latest_crawls, "mid").filter(
            "(crawled_at <= as_of) IS NOT TRUE"
        )
        locked_store.table(POSTS).correct(updates)
    return updates.drop("as_of")


def merge_counters(table: Table, posts: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """Upsert each post's latest captured counters and return the merged table.

    The first merge is seeded from the current ``posts``. Counters are only overwritten by values
    fetched later, even if those are smaller, so captures can be replayed or merged out of order.
    """
    latest_counters = get_latest_counters(feed_pages)
    stored_counters = (
        table.read()
        if table.exists()
        else current_posts(posts, *IDENTITY_COLUMNS, *COUNTER_SNAPSHOT_COLUMNS)
    )

    def nest_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "mid", F.struct(*IDENTITY_COLUMNS, *COUNTER_SNAPSHOT_COLUMNS).alias(name)
        )

    old, new = F.col("old"), F.col("new")
    is_newer = new["crawled_at"] > old["crawled_at"]
    latest_snapshot = F.when(old.isNull() | is_newer, new).otherwise(old)
    action = (
        F.when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
    )
    return table.replace(
        nest_columns(stored_counters, "old")
        .join(nest_columns(latest_counters, "new"), "mid", "full")
        .select(
            "mid",
            *[F.coalesce(old, new)[name].alias(name) for name in IDENTITY_COLUMNS],
            *[latest_snapshot[name].alias(name) for name in COUNTER_SNAPSHOT_COLUMNS],
            action.alias("action"),
        )
    )
