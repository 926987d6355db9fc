"""Collection progress and resume positions for boards, lists, feeds and logged date ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.extract.boards import BOARD_SIZE
from feedmill.extract.edges import (
    LIST_ORDER,
    PAGE_SIZE,
    get_reported_list_sizes,
    listed_accounts,
)
from feedmill.extract.feeds import get_feed_error, parse_feed_pages
from feedmill.operators.lookup import lookup
from feedmill.operators.ordering import top_n_per_group
from feedmill.operators.picking import earliest
from feedmill.plans.parameters import validate_quota
from feedmill.plans.worklists import normalize_logged_stage
from feedmill.schemas import (
    CAPTURE_ORDER_COLUMNS,
    BOARD_KEY,
    EDGE_LIST_KEY,
    EDGES,
    FEED_KEY,
    REQUEST_KEYS,
)
from feedmill.sources.scratch import staged

# Feed pagination: the number of chunks per page and the starting position.
CHUNKS_PER_PAGE = 3
FIRST_CHUNK = {"page": 1, "chunk": 0}


def board_progress(ranks: DataFrame) -> DataFrame:
    """Return one row per stored board, with whether it has all its authors and any missing ranks."""
    authors = ranks.groupBy(*BOARD_KEY, "uid").agg(
        F.count("*").alias("copies"), F.max_by("curr_rank", "crawled_at").alias("rank")
    )
    rank = F.col("rank")
    stored_ranks = F.collect_set(F.when(rank.between(1, BOARD_SIZE), rank))
    missing_ranks = F.array_except(
        F.sequence(F.lit(1).cast("bigint"), F.lit(BOARD_SIZE)), stored_ranks
    )
    boards = authors.groupBy(*BOARD_KEY).agg(
        F.sum("copies").alias("stored_rows"),
        F.count("*").alias("authors"),
        (F.count("*") >= BOARD_SIZE).alias("complete"),
        F.array_join(missing_ranks.cast("array<string>"), ",").alias("missing_ranks"),
    )
    return boards.withColumn(
        "missing_ranks", F.nullif(F.col("missing_ranks"), F.lit(""))
    )


def compute_list_progress(
    edges: DataFrame, parsed_pages: DataFrame, quota: int
) -> DataFrame:
    """Return one row per stored or captured list, with its quota and remaining page range.

    A list's quota is the smaller of the requested quota and its reported size. Partially stored
    pages are fetched again.
    """
    edge_counts = edges.groupBy(*EDGE_LIST_KEY).agg(F.count_distinct("id").alias("ids"))
    stored_count = F.coalesce("ids", F.lit(0))
    target_count = F.least("available", F.lit(validate_quota(quota)))
    return edge_counts.join(
        get_reported_list_sizes(parsed_pages), list(EDGE_LIST_KEY), "full"
    ).select(
        *EDGE_LIST_KEY,
        stored_count.alias("stored_ids"),
        "available",
        target_count.alias("quota"),
        (stored_count >= target_count).alias("done"),
        F.when(
            stored_count < target_count, F.floor(stored_count / PAGE_SIZE) + 1
        ).alias("next_page"),
        F.when(stored_count < target_count, F.ceil(target_count / PAGE_SIZE)).alias(
            "last_page"
        ),
    )


def get_first_list_accounts(pages: DataFrame, quota: int) -> DataFrame:
    """Return the first ``quota`` distinct accounts of each captured list, in the site's order."""
    accounts = listed_accounts(pages, ("id", "name")).filter(F.isnotnull("id"))
    distinct_accounts = earliest(
        accounts.select(*EDGES.key, *LIST_ORDER, "name"), EDGES.key, LIST_ORDER
    )
    top_accounts = top_n_per_group(
        distinct_accounts, EDGE_LIST_KEY, LIST_ORDER, validate_quota(quota), "list_rank"
    )
    return top_accounts.select(*EDGES.key, "list_rank", "page", "name")


def parse_feed_chunks(pages: DataFrame) -> DataFrame:
    """Parse the valid feed captures and apply ``classify_chunks``."""
    parsed_pages = parse_feed_pages(
        pages.filter(get_feed_error().isNull()), ("mid", "pinned")
    )
    posts = F.filter("items", lambda item: ~item["pinned"] & item["mid"].isNotNull())
    content_cols = {"empty": F.array_size("items") == 0, "mids": posts["mid"]}
    return classify_chunks(parsed_pages.withColumns(content_cols))


def classify_chunks(captures: DataFrame) -> DataFrame:
    """Return each successful request's feed position (``place``), ``mids`` and ``ending`` type.

    ``captures`` must be valid captures with an ``empty`` flag and the ``mids`` of their posts. Past
    the end of a feed, the site either returns no items or repeats the previous chunk.
    """
    request_key = REQUEST_KEYS["feed_pages"]
    first_mid = F.get("mids", 0)
    page_window = Window.partitionBy(*FEED_KEY, "page").orderBy("chunk")
    end_reason = F.when(F.col("empty"), "empty").when(
        first_mid == F.lag(first_mid).over(page_window), "repeat"
    )
    return earliest(
        captures.select(*request_key, *CAPTURE_ORDER_COLUMNS, "empty", "mids"),
        request_key,
        CAPTURE_ORDER_COLUMNS,
    ).select(
        *FEED_KEY,
        F.struct("page", "chunk").alias("place"),
        end_reason.alias("ending"),
        "mids",
    )


def get_next_chunks(chunks: DataFrame) -> DataFrame:
    """Return each feed's first missing ``page`` and ``chunk``, and whether it ``ended`` earlier."""
    in_bounds_sql = (
        f"place.page >= 1 AND place.chunk BETWEEN 0 AND {CHUNKS_PER_PAGE - 1}"
    )
    step_sql = (
        f"if({in_bounds_sql}, (place.page - 1L) * {CHUNKS_PER_PAGE} + place.chunk, -1)"
    )
    # The first gap is either at the start or immediately after a fetched chunk.
    candidate_steps = chunks.selectExpr(
        *FEED_KEY,
        "if(ending IS NULL, NULL, place) AS stop",
        f"stack(3, {step_sql}, true, {step_sql} + 1, false, 0L, false) AS (step, answered)",
    )
    return (
        candidate_steps.groupBy(*FEED_KEY, "step")
        .agg(F.bool_or("answered").alias("answered"), F.min("stop").alias("stop"))
        .groupBy(*FEED_KEY)
        .agg(
            F.expr("min(if(answered, NULL, step)) AS gap"), F.min("stop").alias("stop")
        )
        .withColumn("page", F.expr(f"int(gap DIV {CHUNKS_PER_PAGE} + 1)"))
        .withColumn("chunk", F.expr(f"int(gap % {CHUNKS_PER_PAGE})"))
        .selectExpr(
            *FEED_KEY, "page", "chunk", "(stop < struct(page, chunk)) IS TRUE AS ended"
        )
    )


def find_feed_end_positions(pages: DataFrame) -> DataFrame:
    """Return one row per feed with a valid capture, locating its first empty or repeated chunk.

    ``posts`` counts the distinct posts before that position.
    """
    chunks = staged(parse_feed_chunks(pages), "chunks")
    feeds = chunks.groupBy(*FEED_KEY).agg(
        F.count("*").alias("chunks"),
        F.min(F.when(F.isnotnull("ending"), F.struct("place", "ending"))).alias("stop"),
    )
    first_positions = (
        chunks.select(*FEED_KEY, "place", F.explode_outer("mids").alias("mid"))
        .groupBy(*FEED_KEY, "mid")
        .agg(F.min("place").alias("place"))
    )
    is_before_end = F.isnull("stop") | (F.col("place") < F.col("stop.place"))
    return (
        lookup(first_positions, feeds, FEED_KEY)
        .groupBy(
            *FEED_KEY,
            "chunks",
            F.coalesce("stop.ending", F.lit("open")).alias("outcome"),
            F.col("stop.place.page").alias("stop_page"),
            F.col("stop.place.chunk").alias("stop_chunk"),
        )
        .agg(F.count(F.when(is_before_end, F.col("mid"))).alias("posts"))
    )


def merge_completed_ranges(log_records: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent logged date ranges per author and stage, and report the gaps.

    Ranges are first reduced to one per start date, so a window holds at most one row per day.
    """
    ranges = (
        log_records.filter("start_date <= end_date")
        .groupBy("uid", normalize_logged_stage().alias("stage"), "start_date")
        .agg(F.max("end_date").alias("end_date"))
    )
    date_window = Window.partitionBy("uid", "stage").orderBy("start_date")
    covered_until = F.max("end_date").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.isnull("gap") | (F.col("gap") > 0)
    return (
        ranges.withColumn("gap", F.datediff("start_date", covered_until) - 1)
        .withColumn(
            "span_start",
            F.max(F.when(is_span_start, F.col("start_date"))).over(date_window),
        )
        .groupBy("uid", "stage", "span_start")
        .agg(
            F.max("end_date").alias("span_end"),
            (F.datediff(F.max("end_date"), "span_start") + 1).alias("days"),
            F.min_by("gap", "start_date").alias("gap_before"),
        )
    )
