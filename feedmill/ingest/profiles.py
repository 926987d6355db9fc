"""Load profile pages into the profiles table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.profiles import get_first_valid_profiles
from feedmill.ingest.stage import (
    FAILED,
    FINISHED,
    LoadedStage,
    count_rows_by_author,
    fill_missing_outcomes,
)
from feedmill.operators.lookup import lookup
from feedmill.operators.novelty import prefilter_by_batch_keys
from feedmill.operators.sieve import bloom_filter_rows
from feedmill.plans.parameters import PROFILE_STAGE
from feedmill.schemas import PROFILE_FIELDS, PROFILES
from feedmill.store.moves import NEW_KEYS
from feedmill.store.warehouse import Store


def load_profiles(
    store: Store, pages: DataFrame, authors: DataFrame | None = None
) -> LoadedStage:
    """Append the earliest valid capture for each author who has no stored profile.

    Stored profiles are never overwritten. Authors with only invalid captures are marked as failed.
    If ``authors`` is omitted, all authors with a capture are processed.
    """
    with store.exclusive(PROFILES) as locked_store:
        if authors is None:
            stored_keys = prefilter_by_batch_keys(
                locked_store.keys_around(PROFILES, pages), pages, PROFILES.key
            )
            pending_pages = lookup(pages, stored_keys.distinct(), ["uid"], "left_anti")
        else:
            pending_authors = locked_store.unstored(PROFILES, authors.select("uid"))
            pending_pages = lookup(
                bloom_filter_rows(pages, pending_authors, ["uid"]),
                pending_authors,
                ["uid"],
                "left_semi",
            )
        new_profiles = get_first_valid_profiles(pending_pages).selectExpr(
            *PROFILE_FIELDS, "fetched_at AS crawled_at"
        )
        added = locked_store.table(PROFILES).append(new_profiles, NEW_KEYS)

    finished_authors = added.select("uid", F.lit(FINISHED).alias("outcome"))
    outcomes = fill_missing_outcomes(
        pending_pages.select("uid").distinct(), finished_authors, FAILED
    )
    return LoadedStage(PROFILE_STAGE, added, count_rows_by_author(added), outcomes)
