"""Load fan and follow list pages into the edges table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.edges import LIST_ORDER, listed_accounts
from feedmill.functions.payloads import check_required_columns
from feedmill.ingest.stage import (
    LoadedStage,
    compute_author_outcomes,
    count_rows_by_author,
    describe_attempted_requests,
)
from feedmill.operators.lookup import lookup
from feedmill.operators.novelty import prefilter_by_batch_keys, filter_new_rows
from feedmill.operators.ordering import numbered
from feedmill.operators.picking import earliest
from feedmill.operators.sieve import bloom_filter_rows
from feedmill.plans.parameters import EDGE_STAGE, validate_quota
from feedmill.plans.progress import compute_list_progress
from feedmill.schemas import EDGE_FIELDS, EDGE_LIST_KEY, EDGES
from feedmill.session import run_concurrently
from feedmill.sources.scratch import staged
from feedmill.store.moves import NEW_KEYS
from feedmill.store.rejects import format_failed_captures, format_rejected_records
from feedmill.store.warehouse import Store


def load_edges(
    store: Store, pages: DataFrame, quota: int, authors: DataFrame | None = None
) -> LoadedStage:
    """Append new accounts to each list in the site's order, up to the list's quota.

    A list's quota is the smaller of ``quota`` and the list length reported by the site.
    Stored accounts count toward it, and excess accounts are quarantined as ``over_quota``.
    If ``authors`` is omitted, all captured lists are processed.
    """
    validate_quota(quota)
    if authors is not None:
        pages = lookup(
            bloom_filter_rows(pages, authors, ["uid"]),
            authors.select("uid"),
            ["uid"],
            "left_semi",
        )
    accounts = staged(
        listed_accounts(pages, keep_empty=True).withColumn(
            "defect", check_required_columns(EDGES.required)
        ),
        "listed-accounts",
    )

    with store.exclusive(EDGES) as locked_store:
        quota_flags = staged(
            _flag_within_quota(
                accounts, get_stored_edge_keys(locked_store, accounts), quota
            ),
            "queued",
        )
        new_accounts = accounts.join(quota_flags, ["capture_id", "position"])
        within_quota = new_accounts.filter("has_room").selectExpr(
            *EDGE_FIELDS, "fetched_at AS crawled_at"
        )
        over_quota = new_accounts.filter("NOT has_room").withColumn(
            "defect", F.lit("over_quota")
        )
        added, _ = run_concurrently(
            store.spark,
            lambda: locked_store.table(EDGES).append(within_quota, NEW_KEYS),
            lambda: locked_store.quarantine(
                format_failed_captures("edge_pages", accounts),
                format_rejected_records("edge_pages", accounts, EDGE_FIELDS),
                format_rejected_records("edge_pages", over_quota, EDGE_FIELDS),
            ),
        )
    outcomes = compute_author_outcomes(
        describe_attempted_requests(accounts, "uid", "friendship", "page")
    )
    return LoadedStage(EDGE_STAGE, added, count_rows_by_author(added), outcomes)


def get_stored_edge_keys(store: Store, batch: DataFrame) -> DataFrame:
    """Return stored keys for the lists in ``batch``. May include duplicates and false positives."""
    return prefilter_by_batch_keys(
        store.keys_around(EDGES, batch), batch, EDGE_LIST_KEY
    )


def _flag_within_quota(
    accounts: DataFrame, stored_keys: DataFrame, quota: int
) -> DataFrame:
    """Flag new accounts within their list's quota (``has_room``). Ranks only keys, not wide rows."""
    valid_keys = accounts.filter(F.isnull("defect")).select(*EDGES.key, *LIST_ORDER)
    new_keys = filter_new_rows(
        earliest(valid_keys, EDGES.key, LIST_ORDER), stored_keys, EDGES.key
    )
    progress = compute_list_progress(stored_keys, accounts, quota)
    remaining_quota = progress.selectExpr(*EDGE_LIST_KEY, "quota - stored_ids AS room")
    ranked = numbered(
        lookup(new_keys, remaining_quota, EDGE_LIST_KEY),
        EDGE_LIST_KEY,
        LIST_ORDER,
        "turn",
    )
    return ranked.selectExpr("capture_id", "position", "turn <= room AS has_room")
