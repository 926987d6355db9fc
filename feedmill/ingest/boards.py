"""Load leaderboard pages into the leaderboard table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.boards import BOARD_SIZE, board_entries, extract_field_names
from feedmill.extract.records import RECORD_ARRIVAL_ORDER
from feedmill.functions.payloads import check_required_columns
from feedmill.operators.lookup import lookup
from feedmill.operators.novelty import prefilter_by_batch_keys
from feedmill.operators.picking import earliest
from feedmill.schemas import BOARD_KEY, LEADERBOARD, RANK_FIELDS
from feedmill.session import run_concurrently
from feedmill.sources.scratch import staged
from feedmill.store.moves import NEW_KEYS
from feedmill.store.rejects import format_failed_captures, format_rejected_records
from feedmill.store.warehouse import Store


def load_boards(store: Store, pages: DataFrame) -> DataFrame:
    """Append the earliest entry for each new (board, author) pair and return the added rows.

    Newcomer entries and boards that are already full are skipped.
    """
    with store.exclusive(LEADERBOARD) as locked_store:
        return _fill_boards(locked_store, pages)


def get_stored_board_keys(store: Store, pages: DataFrame) -> DataFrame:
    """Return distinct stored keys for the boards in ``pages``, possibly with a few false positives."""
    return prefilter_by_batch_keys(
        store.keys_around(LEADERBOARD, pages), pages, BOARD_KEY
    ).distinct()


def _fill_boards(store: Store, pages: DataFrame) -> DataFrame:
    stored_keys = get_stored_board_keys(store, pages)
    boards = extract_field_names(pages).join(
        stored_keys.groupBy(*BOARD_KEY).count(), list(BOARD_KEY), "full"
    )
    pending_pages = lookup(pages, boards, BOARD_KEY, "left").filter(
        f"coalesce(count, 0) < {BOARD_SIZE}"
    )
    entries = staged(
        board_entries(pending_pages, keep_empty=True)
        .filter("NOT newcomer")
        .withColumn("defect", check_required_columns(LEADERBOARD.required)),
        "board-entries",
    )

    valid_entries = entries.filter(F.isnull("defect")).select(
        *RANK_FIELDS, *RECORD_ARRIVAL_ORDER
    )
    new_entries = earliest(valid_entries, LEADERBOARD.key, RECORD_ARRIVAL_ORDER).join(
        stored_keys, list(LEADERBOARD.key), "left_anti"
    )
    added, _ = run_concurrently(
        store.spark,
        lambda: store.table(LEADERBOARD).append(
            new_entries.selectExpr(*RANK_FIELDS, "fetched_at AS crawled_at"), NEW_KEYS
        ),
        lambda: store.quarantine(
            format_failed_captures("board_pages", entries),
            format_rejected_records("board_pages", entries, RANK_FIELDS),
        ),
    )
    return added
