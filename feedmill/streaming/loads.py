"""Streaming ingestion of comments, posts and follower/following edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.bodies import parse_long_texts, with_body_fields
from feedmill.extract.comments import extract_comment_rows
from feedmill.extract.edges import parse_edge_pages
from feedmill.extract.feeds import is_post, get_item_rejection_reason, extract_item_rows
from feedmill.extract.records import RECORD_ARRIVAL_ORDER, explode_records
from feedmill.ingest.posts import FEED_FIELDS
from feedmill.operators.novelty import prefilter_by_batch_keys
from feedmill.operators.picking import earliest
from feedmill.schemas import (
    CAPTURE_ORDER_COLUMNS,
    COMMENT_FIELDS,
    COMMENTS_L1,
    EDGES,
    POST_FIELDS,
    POSTS,
    parse_schema,
)
from feedmill.session import run_concurrently
from feedmill.store.rejects import format_failed_captures, format_rejected_records
from feedmill.store.warehouse import Store
from feedmill.streaming.live import LiveJob, LiveTable, held, flag_first_occurrences


class _BaseLoadJob(LiveJob):
    def store(self) -> Store:
        """Return a store with the landing directory's historical tables and the job's quarantine."""
        return Store(self.spark, self.folder, earlier=self.landing)


class CommentLoad(_BaseLoadJob):
    """Loads the earliest version of each comment and reply missing from the historical tables.

    The output table is the only state. When captures arrive out of order, the one fetched earlier
    replaces the existing row.
    """

    columns = parse_schema("depth int, parent_id string") | COMMENT_FIELDS
    key = ("comment_id",)

    def table(self) -> LiveTable:
        order_columns = parse_schema(
            "fetched_at timestamp_ntz, capture_id bigint, position int"
        )
        return LiveTable(
            self.spark,
            f"{self.folder}/table",
            self.columns,
            self.key,
            order_columns,
            earliest,
        )

    def changes(self) -> DataFrame:
        return extract_comment_rows(self.captures("comment_pages"), keep_empty=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df) as cached_df:
            self._load(cached_df)

    def _load(self, batch_df: DataFrame) -> None:
        store, table = self.store(), self.table()
        valid_df = batch_df.filter(F.isnull("defect")).select(
            *self.columns, *RECORD_ARRIVAL_ORDER
        )
        earliest_df = earliest(valid_df, self.key, RECORD_ARRIVAL_ORDER)
        arrival_order = F.struct(*RECORD_ARRIVAL_ORDER)
        existing_df = table.around(earliest_df, self.key).select(
            "comment_id", arrival_order.alias("held")
        )
        upserts_df = (
            store.unstored(COMMENTS_L1, earliest_df)
            .join(existing_df, "comment_id", "left")
            .filter(F.isnull("held") | (arrival_order < F.col("held")))
        )
        run_concurrently(
            self.spark,
            lambda: table.upsert(upserts_df.drop("held")),
            lambda: store.quarantine(
                format_failed_captures("comment_pages", batch_df),
                format_rejected_records("comment_pages", batch_df, COMMENT_FIELDS),
            ),
        )


class PostLoad(_BaseLoadJob):
    """Matches feed items to post bodies, regardless of arrival order, and loads the new posts.

    Both streams are unioned and aggregated by post, so state holds only the earliest item and body
    seen so far. A stream-stream join would retain and match every duplicate on both sides.
    """

    columns = POST_FIELDS
    key = POSTS.key

    def changes(self) -> DataFrame:
        items_df = (
            extract_item_rows(self.captures("feed_pages"))
            .filter(is_post() & get_item_rejection_reason().isNull())
            .select("mid", F.struct(*RECORD_ARRIVAL_ORDER, *FEED_FIELDS).alias("item"))
        )
        bodies_df = (
            parse_long_texts(self.captures("long_texts"))
            .filter(F.isnull("problem"))
            .select("mid", F.struct(*CAPTURE_ORDER_COLUMNS, "html").alias("text"))
        )
        return (
            items_df.unionByName(bodies_df, allowMissingColumns=True)
            .groupBy("mid")
            .agg(F.min("item").alias("item"), F.min("text").alias("text"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        matched_df = batch_df.filter("item IS NOT NULL AND text IS NOT NULL").select(
            "item.*", "text.html"
        )
        with held(matched_df) as cached_df:
            new_df = self.store().unstored(POSTS, cached_df)
            super().apply(with_body_fields(new_df).select(*self.columns), batch_id)


class EdgeRefresh(_BaseLoadJob):
    """Maintains one row per edge, with its first-seen and last-seen times and latest attributes."""

    columns = parse_schema(
        """friendship string, uid bigint, id bigint, name string, followers_count bigint,
        first_seen timestamp_ntz, last_seen timestamp_ntz, sightings bigint, is_new boolean"""
    )
    key = EDGES.key

    def changes(self) -> DataFrame:
        pages_df = parse_edge_pages(
            self.captures("edge_pages"), ("id", "name", "followers_count")
        )
        latest_record = F.max(
            F.struct(*RECORD_ARRIVAL_ORDER, "name", "followers_count")
        )
        return (
            explode_records(
                pages_df.withColumn("users", flag_first_occurrences("users", "id")),
                "users",
            )
            .select("*", "record.*")
            .filter(F.isnotnull("id"))
            .groupBy(*self.key)
            .agg(
                latest_record["name"].alias("name"),
                latest_record["followers_count"].alias("followers_count"),
                F.min("fetched_at").alias("first_seen"),
                latest_record["fetched_at"].alias("last_seen"),
                F.count_if("is_first").alias("sightings"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df) as cached_df:
            stored_keys_df = prefilter_by_batch_keys(
                self.store().keys_around(EDGES, cached_df), cached_df, self.key
            )
            existing_df = stored_keys_df.selectExpr(
                *self.key, "false AS is_new"
            ).distinct()
            flagged_df = cached_df.join(existing_df, list(self.key), "left").fillna(
                {"is_new": True}
            )
            super().apply(flagged_df, batch_id)
