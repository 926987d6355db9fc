"""Preconfigured streaming jobs that use a data directory as the landing directory.

Each starts from a new checkpoint in the shared scratch directory, processes the available files and
returns its result. Use the CLI or the job classes to run a job continuously or to resume it.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import new_scratch_path
from feedmill.streaming.activity import CommenterSessions, TopicWindows
from feedmill.streaming.live import LiveJob
from feedmill.streaming.loads import CommentLoad, EdgeRefresh, PostLoad
from feedmill.streaming.monitors import BoardProgress, CaptureHealth, PostGrowth


def _run_stream_to_completion(
    job_class: type[LiveJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_class(
        Dataset(spark, data_dir), new_scratch_path(spark, "stream")
    ).catch_up()


def stream_comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate comments and replies as their pages arrive."""
    return _run_stream_to_completion(CommentLoad, spark, data_dir)


def stream_post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed item and post body streams, and store the new posts."""
    return _run_stream_to_completion(PostLoad, spark, data_dir)


def stream_edge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of listed accounts with their first-seen and last-seen timestamps."""
    return _run_stream_to_completion(EdgeRefresh, spark, data_dir)


def stream_board_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each leaderboard's progress and completion time as its pages arrive."""
    return _run_stream_to_completion(BoardProgress, spark, data_dir)


def stream_post_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each post's likes gained per hour across repeated feed captures."""
    return _run_stream_to_completion(PostGrowth, spark, data_dir)


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the hourly comment count and failure rate of comment fetches."""
    return _run_stream_to_completion(CaptureHealth, spark, data_dir)


def stream_topic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's posts in sliding one-day windows as posts are stored."""
    return _run_stream_to_completion(TopicWindows, spark, data_dir)


def stream_commenter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each account's comments as they are stored."""
    return _run_stream_to_completion(CommenterSessions, spark, data_dir)
