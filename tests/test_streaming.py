"""Test that streaming results are independent of arrival order, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from feedmill.schemas import QUARANTINE
from feedmill.sources import files
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import get_checkpoint_dir
from feedmill.statements import load_statement
from feedmill.store import table as tables
from feedmill.streaming import live
from feedmill.streaming.activity import CommenterSessions, TopicWindows
from feedmill.streaming.loads import CommentLoad, EdgeRefresh, PostLoad
from feedmill.streaming.monitors import BoardProgress, CaptureHealth, PostGrowth
from tests import samples as make
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    append_input_file,
    collect_sorted,
    settings,
    write_tables,
)

JOBS = {
    "stream_comment_ingest": (CommentLoad, ["comment_pages"]),
    "stream_post_ingest": (PostLoad, ["feed_pages", "long_texts"]),
    "stream_edge_refresh": (EdgeRefresh, ["edge_pages"]),
    "stream_board_progress": (BoardProgress, ["board_pages"]),
    "stream_post_growth": (PostGrowth, ["feed_pages"]),
    "stream_capture_health": (CaptureHealth, ["comment_pages"]),
    "stream_topic_windows": (TopicWindows, ["stored_posts"]),
    "stream_commenter_sessions": (CommenterSessions, ["stored_comments"]),
}


def interrupted_run(spark, folder, job, streamed) -> list:
    """Stream out-of-order rows in three chunks, crashing once between a write and its checkpoint."""
    input_tables = generate_edge_case_tables(seed=2)
    shuffled = {
        name: random.Random(6).sample(input_tables[name], len(input_tables[name]))
        for name in streamed
    }
    first_chunks = {name: rows[0::3] for name, rows in shuffled.items()}
    landing = Dataset(
        spark, write_tables(folder / "landing", input_tables | first_chunks)
    )
    state_dir = str(folder / "state")

    class CrashingJob(job):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("made-up crash")

    job(landing, state_dir).catch_up()
    for chunk_index in (1, 2):
        for name, rows in shuffled.items():
            append_input_file(landing.folder, name, rows[chunk_index::3])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashingJob(landing, state_dir, files_per_batch=1).catch_up()
    return job(landing, state_dir, files_per_batch=1).catch_up().collect()


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    folders = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: (
                folder / "landing",
                pool.submit(interrupted_run, spark, folder, *JOBS[name]),
            )
            for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_despite_reordering_batching_and_crash(name, interrupted):
    landing_dir, future = interrupted[name]
    assert future.result()
    assert_same_rows(
        future.result(),
        connect_duckdb(landing_dir).sql(load_statement(name)).fetchall(),
    )


def test_deduplication_keeps_earliest_fetched_comment_when_ingested_late(
    make_dataset, tmp_path
):
    def make_page(minute, text):
        comments = [make.comment("a", text=text), make.comment(None)]
        return make.comment_page(1, "p", comments, minute=minute)

    data = make_dataset(
        comment_pages=[make_page(5, "second"), make.comment_page(1, "p", body="")]
    )
    job = CommentLoad(data, str(tmp_path / "state"))
    assert collect_sorted(job.catch_up(), "content") == [("second",)]
    append_input_file(
        data.folder, "comment_pages", [make_page(1, "first"), make_page(9, "third")]
    )
    assert collect_sorted(job.catch_up(), "content") == [("first",)]
    reasons = collect_sorted(job.store().table(QUARANTINE).read(), "reason")
    assert reasons == [("missing_comment_id",)] * 3 + [("no_body",)]


def test_stream_cleans_up_scratch_files_and_compacts_batches(
    spark, make_dataset, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 2)
    data = make_dataset()
    for comment_id in range(6):
        comments = [make.comment(str(comment_id)), make.comment(None)]
        append_input_file(
            data.folder, "comment_pages", [make.comment_page(1, "p", comments)]
        )
    scratch_glob = f"{get_checkpoint_dir(spark)}/feedmill/*"
    before = files.glob_paths(spark, scratch_glob)

    job = CommentLoad(data, str(tmp_path / "state"), files_per_batch=1)
    quarantine = job.store().table(QUARANTINE)
    assert job.catch_up().count() == quarantine.read().count() == 6
    assert (
        len(quarantine.batches()) <= 2
        and files.glob_paths(spark, scratch_glob) == before
    )


def test_live_table_compacts_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 2)
    table = live.create_batch_ordered_table(
        spark, str(tmp_path), {"id": "int", "value": "int"}, ["id"]
    )
    for batch_id in range(3):
        batch_df = make_df(spark, "id int, value int", [(-1, batch_id), (batch_id, 0)])
        table.upsert(live.with_batch_id(batch_df, batch_id))
    assert all("-whole-" in path for path in table.read().inputFiles())
    assert collect_sorted(table.read(), "id", "value") == [
        (-1, 2),
        (0, 0),
        (1, 0),
        (2, 0),
    ]
