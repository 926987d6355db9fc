"""Orchestration of a collection run, which executes the stages in order for a set of authors.

A run can be interrupted at any point and restarted with the same parameters. Each stage inserts
only keys missing from the store, and logs an author only after the author's rows are written.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.ingest.boards import load_boards
from feedmill.ingest.comments import load_comments, load_replies
from feedmill.ingest.edges import load_edges
from feedmill.ingest.posts import load_posts
from feedmill.ingest.profiles import load_profiles
from feedmill.ingest.stage import FAILED, WAITING, LoadedStage, finalize_stage
from feedmill.plans.parameters import (
    COMMENT_STAGE,
    DATED_STAGES,
    DEFAULT_EDGE_QUOTA,
    EDGE_STAGE,
    POST_STAGE,
    PROFILE_STAGE,
    REPLY_STAGE,
    STAGES,
    BoardPeriod,
    DateRange,
    validate_quota,
)
from feedmill.plans.worklists import get_ranked_authors
from feedmill.schemas import (
    COMMENT_LEVELS,
    COMMENTS_L1,
    COMMENTS_L2,
    EDGES,
    LEADERBOARD,
    POSTS,
    PROFILES,
)
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import staged
from feedmill.store.current import get_current_comments
from feedmill.store.warehouse import Store

logger = logging.getLogger(__name__)

STAGE_TARGETS = {
    PROFILE_STAGE: PROFILES,
    EDGE_STAGE: EDGES,
    POST_STAGE: POSTS,
    COMMENT_STAGE: COMMENTS_L1,
    REPLY_STAGE: COMMENTS_L2,
}


class RunStopped(Exception):
    """Raised by a listener to stop a run early. Rerunning completes the remaining work."""


@dataclass(frozen=True)
class CollectionRun:
    """Loads ``captures`` into ``store``. The stages always run in the order of ``STAGES``."""

    store: Store
    captures: Dataset
    days: DateRange
    stages: Sequence[str] = DATED_STAGES
    edge_quota: int = DEFAULT_EDGE_QUOTA

    def __post_init__(self):
        validate_quota(self.edge_quota)
        if not self.stages or not set(self.stages) <= set(STAGES):
            raise ValueError(
                f"stages must be one or more of {STAGES}, not {self.stages}"
            )

    def for_authors(
        self, authors: DataFrame, listener: Callable[[LoadedStage], None] | None = None
    ) -> DataFrame:
        """Run for each ``uid`` in ``authors``; report ``skipped`` and ``rows_added`` per stage.

        ``listener`` is called after each stage's rows are written, before its authors are logged.
        """
        authors = staged(authors.select("uid").distinct(), "authors")
        reports = [
            authors.join(loaded.outcomes, "uid", "left")
            .join(loaded.added_by_author, "uid", "left")
            .select(
                "uid",
                F.lit(loaded.stage).alias("stage"),
                F.isnull("outcome").alias("skipped"),
                F.coalesce("rows_added", F.lit(0)).alias("rows_added"),
            )
            for loaded in self._run(authors, listener)
        ]
        return reduce(DataFrame.union, reports)

    def for_period(self, period: BoardPeriod) -> DataFrame:
        """Load a period's leaderboards and run for their authors; report counts per table."""
        keys_before = _get_distinct_keys(self.store)
        ranks = load_boards(
            self.store, self.captures["board_pages"].filter(period.matches())
        )
        authors = staged(get_ranked_authors(self.store.ranks(), period), "authors")
        new_rows = {LEADERBOARD.name: ranks}
        new_rows.update(
            {
                STAGE_TARGETS[loaded.stage].name: loaded.added
                for loaded in self._run(authors)
            }
        )
        return _count_rows_by_target(
            {
                "keys_before": keys_before,
                "rows_added": new_rows,
                "keys_after": _get_distinct_keys(self.store),
            }
        )

    def _run(
        self, authors: DataFrame, listener: Callable[[LoadedStage], None] | None = None
    ) -> list[LoadedStage]:
        completed_stages: list[LoadedStage] = []
        for stage in sorted(set(self.stages), key=STAGES.index):
            logger.info("loading stage %s", stage)
            loaded = self._load(stage, authors)
            # While an author's posts or comments are incomplete, more parent rows may still arrive.
            incomplete_authors = [
                prev.authors(FAILED, WAITING) for prev in completed_stages if prev.days
            ]
            if incomplete_authors:
                loaded = loaded.holding_back(
                    reduce(DataFrame.union, incomplete_authors).distinct()
                )
            if listener:
                listener(loaded)
            finalize_stage(self.store, loaded)
            completed_stages.append(loaded)
        return completed_stages

    def _load(self, stage: str, authors: DataFrame) -> LoadedStage:
        store, captures = self.store, self.captures
        if stage == PROFILE_STAGE:
            return load_profiles(store, captures["profile_pages"], authors)
        if stage == EDGE_STAGE:
            return load_edges(store, captures["edge_pages"], self.edge_quota, authors)
        if stage == POST_STAGE:
            feed_pages = captures["feed_pages"]
            long_texts = captures["long_texts"]
            return load_posts(store, feed_pages, long_texts, authors, self.days)
        loader = load_comments if stage == COMMENT_STAGE else load_replies
        return loader(store, captures["comment_pages"], authors, self.days)


def _get_distinct_keys(store: Store) -> dict[str, DataFrame]:
    """Map each table name to a DataFrame with one row per key currently in the store."""
    keys_by_table = {
        LEADERBOARD.name: store.ranks().select(*LEADERBOARD.key),
        PROFILES.name: store.table(PROFILES).read().select(*PROFILES.key),
        EDGES.name: store.edges().select(*EDGES.key),
        POSTS.name: store.posts().select(*POSTS.key),
    }
    comments = get_current_comments(store.comments(), "depth")
    return {name: keys.distinct() for name, keys in keys_by_table.items()} | {
        spec.name: comments.filter(F.col("depth") == depth)
        for depth, (spec, _) in COMMENT_LEVELS.items()
    }


def _count_rows_by_target(measures: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return row counts pivoted to one row per target and one column per measure."""
    counts = [
        df.selectExpr(
            f"'{target}' AS target", f"'{measure}' AS measure", "count(*) AS rows"
        )
        for measure, targets in measures.items()
        for target, df in targets.items()
    ]
    by_target = reduce(DataFrame.union, counts).groupBy("target")
    return by_target.pivot("measure", list(measures)).sum("rows").fillna(0)
