"""Find each author's pending requests and reopen work that was incorrectly logged as complete."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.extract.bodies import parse_long_texts
from feedmill.extract.comments import FIRST_CURSOR
from feedmill.extract.feeds import is_post, get_item_rejection_reason, extract_item_rows
from feedmill.extract.profiles import extract_valid_profiles
from feedmill.functions.times import to_calendar_date
from feedmill.operators.lookup import lookup
from feedmill.operators.novelty import filter_new_rows
from feedmill.operators.sieve import bloom_filter_rows
from feedmill.plans import worklists
from feedmill.plans.cursors import THREAD_KEY, trace_cursor_chains
from feedmill.plans.parameters import (
    DATED_STAGES,
    POST_STAGE,
    PROFILE_STAGE,
    STAGE_BY_DEPTH,
    DateRange,
)
from feedmill.plans.progress import FIRST_CHUNK, parse_feed_chunks, get_next_chunks
from feedmill.schemas import COMPLETION_LOG, FEED_KEY, REQUEST_KEYS
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import staged
from feedmill.store.current import current_posts, get_first_level_comments
from feedmill.store.table import Table
from feedmill.store.warehouse import Store

PENDING_KEY = ("uid", "stage", "start_date", "end_date")


def get_next_requests(
    captures: Dataset, store: Store, authors: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return one row per stage, pending author and request needed next.

    ``kind`` is profile, feed, body or thread, and ``subject`` is the requested author, post or
    comment. A feed resumes at its first missing chunk, and a thread where its cursor chain broke,
    regardless of the site's reported counts. ``tries`` counts the request's captures so far.
    """
    pending_work = worklists.get_pending_authors_by_stage(
        authors, store.completions(), DATED_STAGES, date_range
    )
    pending_work = staged(pending_work, "pending-work")
    post_authors = pending_work.filter(F.col("stage") == POST_STAGE).select("uid")
    feed_pages = bloom_filter_rows(
        captures["feed_pages"].filter(date_range.matches()), post_authors, ["uid"]
    )
    feed_pages = lookup(feed_pages, post_authors, ["uid"], "left_semi")

    pending_threads = staged(
        worklists.get_pending_threads(pending_work, store, date_range), "threads"
    )
    comment_pages = bloom_filter_rows(
        captures["comment_pages"], pending_threads, ["parent_id"]
    )
    threads = (
        pending_threads.join(
            trace_cursor_chains(comment_pages), list(THREAD_KEY), "left"
        )
        .filter("outcome IS NULL OR outcome = 'broken'")
        .withColumn("page_cursor", F.coalesce("resume_cursor", F.lit(FIRST_CURSOR)))
    )
    profiles = find_missing_profiles(
        authors, captures["profile_pages"], store.profiles()
    )
    feeds = find_incomplete_feeds(date_range.feeds_of(post_authors), feed_pages)
    bodies = find_posts_missing_body(feed_pages, captures["long_texts"], store.posts())

    def describe_requests(
        df: DataFrame,
        table: str,
        stage_sql: str,
        kind: str,
        subject_col: str,
        *position_cols: str,
    ):
        request_key = list(REQUEST_KEYS[table])
        attempt_counts = (
            bloom_filter_rows(captures[table], df, request_key)
            .groupBy(*request_key)
            .count()
        )
        return df.join(attempt_counts, request_key, "left").selectExpr(
            f"{stage_sql} AS stage",
            "uid",
            f"'{kind}' AS kind",
            f"string({subject_col}) AS subject",
            *position_cols,
            "coalesce(count, 0) AS tries",
        )

    request_dfs = [
        describe_requests(
            profiles, "profile_pages", f"'{PROFILE_STAGE}'", "profile", "uid"
        ),
        describe_requests(
            feeds, "feed_pages", f"'{POST_STAGE}'", "feed", "uid", "page", "chunk"
        ),
        describe_requests(bodies, "long_texts", f"'{POST_STAGE}'", "body", "mid"),
        describe_requests(
            threads, "comment_pages", "stage", "thread", "parent_id", "page_cursor"
        ),
    ]
    requests = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), request_dfs
    )
    return requests.select(
        "stage", "uid", "kind", "subject", "page", "chunk", "page_cursor", "tries"
    )


def find_missing_profiles(
    authors: DataFrame, pages: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Filter the distinct ``authors`` to those with no stored profile or valid profile capture."""
    captured_uids = extract_valid_profiles(
        bloom_filter_rows(pages, authors, ["uid"])
    ).select("uid")
    return authors.join(
        captured_uids.union(profiles.select("uid")).distinct(), "uid", "left_anti"
    )


def find_incomplete_feeds(feeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter the distinct ``feeds`` to incomplete ones, adding the next ``page`` and ``chunk``."""
    feed_progress = feeds.join(
        get_next_chunks(parse_feed_chunks(pages)), list(FEED_KEY), "left"
    )
    return feed_progress.filter("ended IS NOT TRUE").drop("ended").fillna(FIRST_CHUNK)


def find_posts_missing_body(
    feed_pages: DataFrame, long_texts: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return ``uid`` and ``mid`` of new, otherwise valid feed posts that have no valid body."""
    items = extract_item_rows(
        feed_pages, ("mid", "pinned", "screen_name", "created_at")
    )
    valid_posts = (
        items.filter(is_post() & get_item_rejection_reason().isNull())
        .select("uid", "mid")
        .distinct()
    )
    valid_posts = staged(valid_posts, "valid-items")
    valid_bodies = parse_long_texts(
        bloom_filter_rows(long_texts, valid_posts, ["mid"])
    ).filter(F.isnull("problem"))
    return filter_new_rows(valid_posts, posts, ["mid"]).join(
        valid_bodies.select("mid").distinct(), "mid", "left_anti"
    )


def repair_log(
    log_table: Table, captures: Dataset, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Rewrite a completion log without the entries that the captures show to be unfinished.

    Returns each distinct entry with its count of ``unfinished`` feeds or threads and whether it was
    ``reopened``. Reopening a stage reopens later stages for the same author and date range, since
    new posts add new threads. Entries without captures cannot be checked and stay in the log.
    """
    log_records = log_table.read()
    audit_results = _evaluate_log_records(log_records, captures, posts, comments)
    log_table.replace(_filter_log_records(log_records, audit_results, "left_anti"))
    return audit_results


def repair_store_log(store: Store, captures: Dataset) -> DataFrame:
    """Like ``repair_log``, for a store. The log of earlier runs is overridden, not rewritten."""
    with store.exclusive(COMPLETION_LOG) as locked_store:
        log_records = locked_store.completions()
        log_table = locked_store.table(COMPLETION_LOG)
        audit_results = _evaluate_log_records(
            log_records, captures, locked_store.posts(), locked_store.comments()
        )
        if locked_store.earlier is not None:
            locked_store.reopened().append(
                _filter_log_records(log_records, audit_results, "left_semi").distinct()
            )
        log_table.replace(
            _filter_log_records(log_table.read(), audit_results, "left_anti")
        )
    return audit_results


def _filter_log_records(
    log_records: DataFrame, audit_results: DataFrame, how: str
) -> DataFrame:
    """Return the reopened log records (semi join) or the remaining ones (anti join)."""
    normalized = log_records.withColumn("stage", worklists.normalize_logged_stage())
    reopened_keys = audit_results.filter("reopened").select(*PENDING_KEY)
    return lookup(normalized, reopened_keys, PENDING_KEY, how).select(
        *log_records.columns
    )


def _evaluate_log_records(
    log_records: DataFrame, captures: Dataset, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    entries = (
        log_records.withColumn("stage", worklists.normalize_logged_stage())
        .select(*PENDING_KEY)
        .distinct()
    )
    pages = captures["feed_pages"]
    incomplete_feeds = find_incomplete_feeds(pages.select(*FEED_KEY).distinct(), pages)
    incomplete_feeds = incomplete_feeds.selectExpr(
        *FEED_KEY, f"'{POST_STAGE}' AS stage", "1L AS feeds"
    )

    start = F.col("start_date")
    end = F.col("end_date")
    days_in_range = F.filter("days", lambda x: x["day"].between(start, end))
    broken_thread_count = F.aggregate(
        days_in_range["count"], F.expr("0L"), lambda total, count: total + count
    )
    stage_order = F.array_position(F.lit(list(DATED_STAGES)), F.col("stage"))
    stage_window = Window.partitionBy(*FEED_KEY).orderBy(stage_order)
    audit_results = (
        lookup(
            entries,
            _count_broken_threads(captures, posts, comments),
            ["uid", "stage"],
            "left",
        )
        .join(incomplete_feeds, list(PENDING_KEY), "left")
        .select(
            *PENDING_KEY,
            F.coalesce("feeds", broken_thread_count, F.lit(0)).alias("unfinished"),
        )
        .withColumn("reopened", F.max("unfinished").over(stage_window) > 0)
    )
    return staged(audit_results, "log-verdicts")


def _count_broken_threads(
    captures: Dataset, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count broken threads by post date, collected into a ``days`` array per author and stage."""
    broken_threads = trace_cursor_chains(captures["comment_pages"]).filter(
        "outcome = 'broken'"
    )
    parent_comments = get_first_level_comments(comments).withColumnRenamed(
        "comment_id", "parent_id"
    )
    stage = F.get(F.lit(list(STAGE_BY_DEPTH.values())), F.col("depth") - 1)
    return (
        broken_threads.filter("depth IN (1, 2)")
        .join(parent_comments, "parent_id", "left")
        .groupBy(stage.alias("stage"), F.expr("if(depth = 1, parent_id, mid) AS mid"))
        .count()
        .join(current_posts(posts, "uid", "created_at"), "mid")
        .groupBy("uid", "stage", to_calendar_date("created_at").alias("day"))
        .agg(F.sum("count").alias("count"))
        .groupBy("uid", "stage")
        .agg(F.collect_list(F.struct("day", "count")).alias("days"))
    )
