"""Post-write logic shared by all stages: compute and record each author's outcome.

An author is *failed* if any of their requests was attempted but never succeeded, *waiting* if a
required request has not been attempted, and *finished* otherwise. Only finished authors are
written to the completion log, so a later run retries the others.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.plans.parameters import DateRange
from feedmill.schemas import COMPLETION_LOG
from feedmill.session import run_concurrently
from feedmill.store.warehouse import Store

FINISHED = "finished"
FAILED = "failed"
WAITING = "waiting"


@dataclass(frozen=True)
class LoadedStage:
    """A stage whose rows have been written but whose authors are not yet logged.

    ``added`` holds the new rows as written, and ``added_by_author`` their count per ``uid``.
    ``outcomes`` has one row per author that the stage processed. ``days`` is set for stages that
    operate on a date range; only those maintain a completion log.
    """

    stage: str
    added: DataFrame
    added_by_author: DataFrame
    outcomes: DataFrame
    days: DateRange | None = None

    def authors(self, *outcomes: str) -> DataFrame:
        """Return the ``uid`` of each author with one of the given outcomes."""
        return self.outcomes.filter(F.col("outcome").isin(*outcomes)).select("uid")

    def holding_back(self, authors: DataFrame) -> "LoadedStage":
        """Return a copy with ``authors``, which must be distinct, waiting instead of finished."""
        deferred_df = authors.withColumn("held", F.lit(True))
        outcome = F.col("outcome")
        new_outcome = F.when(F.col("held") & (outcome == FINISHED), WAITING).otherwise(
            outcome
        )
        outcomes = self.outcomes.join(deferred_df, "uid", "left").select(
            "uid", new_outcome.alias("outcome")
        )
        return replace(self, outcomes=outcomes)


def finalize_stage(store: Store, loaded: LoadedStage) -> DataFrame:
    """Record failed authors and, for dated stages, log finished ones. Return the new rows."""
    writes = [lambda: store.list_failed(loaded.stage, loaded.authors(FAILED))]
    if loaded.days:
        log_entries = loaded.authors(FINISHED).withColumns(
            {
                "info_type": F.lit(loaded.stage),
                "start_date": F.lit(loaded.days.start),
                "end_date": F.lit(loaded.days.end),
            }
        )
        writes.append(lambda: store.table(COMPLETION_LOG).append(log_entries))
    run_concurrently(store.spark, *writes)
    return loaded.added


def describe_attempted_requests(
    captures: DataFrame, author_col: str, *request_cols: str
) -> DataFrame:
    """Build ``compute_author_outcomes`` input from captures with a ``problem`` column."""
    return _describe_requests(
        captures, author_col, request_cols, F.lit(True), F.isnull("problem")
    )


def describe_required_requests(
    df: DataFrame, author_col: str, *request_cols: str | Column
) -> DataFrame:
    """Build ``compute_author_outcomes`` input for requests that are required to succeed."""
    return _describe_requests(df, author_col, request_cols, F.lit(False), F.lit(False))


def _describe_requests(
    df: DataFrame,
    author_col: str,
    request_cols: tuple,
    attempted: Column,
    succeeded: Column,
) -> DataFrame:
    requests = df.select(
        author_col, F.concat_ws("/", *request_cols), attempted, succeeded
    )
    return requests.toDF("uid", "request", "tried", "good")


def compute_author_outcomes(requests: DataFrame) -> DataFrame:
    """Return the ``outcome`` of every author with at least one request."""
    request_states = requests.groupBy("uid", "request").agg(
        F.bool_or("tried").alias("tried"), F.bool_or("good").alias("good")
    )
    any_failed = F.bool_or(F.col("tried") & ~F.col("good"))
    outcome = (
        F.when(any_failed, FAILED).when(F.bool_and("good"), FINISHED).otherwise(WAITING)
    )
    return request_states.groupBy("uid").agg(outcome.alias("outcome"))


def fill_missing_outcomes(
    authors: DataFrame, outcomes: DataFrame, default: str
) -> DataFrame:
    """Assign the ``default`` outcome to authors with no requests."""
    return authors.join(outcomes, "uid", "left").fillna({"outcome": default})


def count_rows_by_author(added_df: DataFrame) -> DataFrame:
    """Return ``rows_added`` per ``uid``, for tables whose ``uid`` identifies the author."""
    return added_df.groupBy("uid").agg(F.count("*").alias("rows_added"))
