"""Reconcile legacy tab-separated files against the store."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.backfill.layouts import (
    COMMENT_FILES,
    EDGE_FILES,
    POST_FILES,
    Layout,
    aligned,
)
from feedmill.operators.sieve import bloom_filter_rows
from feedmill.operators.sizing import repartition_small_input
from feedmill.sources.scratch import staged
from feedmill.store.current import get_current_rows

_CONTENT_COLUMNS = ("uid", "screen_name", "created_at", "content")


def reconcile_records(
    records: DataFrame, edges: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Classify each edge, post and comment in the files as ``missing``, ``same`` or ``differs``.

    The latest of a key's ``file_rows`` is compared with its current stored row, and ``differing``
    lists the mismatched columns. Counters are expected to change and are not compared. The files
    cannot distinguish null from an empty string, so the two are treated as equal.
    """
    comparisons = (
        (EDGE_FILES, edges, ("name", "created_at")),
        (POST_FILES, posts, _CONTENT_COLUMNS),
        (
            COMMENT_FILES,
            comments.withColumnRenamed("parent_id", "mid"),
            (*_CONTENT_COLUMNS, "mid"),
        ),
    )
    records = aligned(records, [layout for layout, _, _ in comparisons])
    return reduce(
        DataFrame.union,
        [_reconcile_layout(records, *comparison) for comparison in comparisons],
    )


def _reconcile_layout(
    records: DataFrame,
    layout: Layout,
    stored_df: DataFrame,
    compare_columns: tuple[str, ...],
) -> DataFrame:
    key = layout.target.key
    parsed_df = layout.read(
        repartition_small_input(records.filter(layout.claims()), "path", "record_no")
    )
    latest_record = F.max(
        F.struct("crawl_date", "path", "record_no", *compare_columns)
    ).alias("filed")
    source = parsed_df.filter(F.isnull("defect")).groupBy(*key)
    source = staged(
        source.agg(F.count("*").alias("file_rows"), latest_record), "filed-records"
    )
    current_df = get_current_rows(
        bloom_filter_rows(stored_df, source, key), key, compare_columns
    )
    target = current_df.select(*key, F.struct(*compare_columns).alias("held"))

    def flag_mismatch(name: str) -> Column:
        sides = [F.col(side)[name] for side in ("filed", "held")]
        if layout.target.columns[name] == "string":
            sides = [F.coalesce(side, F.lit("")) for side in sides]
        return F.when(~F.equal_null(*sides), name)

    mismatches = F.concat_ws(",", *map(flag_mismatch, compare_columns))
    status = (
        F.when(F.isnull("held"), "missing")
        .when(mismatches != "", "differs")
        .otherwise("same")
    )
    return source.join(target, list(key), "left").select(
        F.lit(layout.target.name).alias("target"),
        F.concat_ws("/", *key).alias("record_key"),
        "file_rows",
        "filed.crawl_date",
        status.alias("finding"),
        F.when(status == "differs", mismatches).alias("differing"),
    )
