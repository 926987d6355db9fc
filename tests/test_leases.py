"""Test leases with concurrent writers: mutual exclusion and recovery after a writer crashes."""

import subprocess
import sys
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from feedmill.ingest.comments import load_pages
from feedmill.schemas import POSTS
from feedmill.store.lease import (
    PATIENCE_SETTING,
    SILENCE_SETTING,
    Lease,
    LeaseLost,
    StoreBusy,
)
from tests import samples as make
from tests.support import collect_sorted, settings

# Holds the lease in the given directory until stdin is closed.
LEASE_HOLDER_SCRIPT = f"""
import sys
from feedmill.session import build_session
from feedmill.store.lease import Lease

with Lease(build_session("local[1]", {{"{SILENCE_SETTING}": "2"}}), sys.argv[1]):
    print("held", flush=True)
    sys.stdin.read()
"""


@pytest.fixture
def short_silence(spark):
    with settings(spark, {SILENCE_SETTING: "2"}):
        yield


def test_lease_is_mutually_exclusive(spark, tmp_path):
    holders = []
    holder_counts = []
    barrier = threading.Barrier(8)

    def run_writer(writer_id: int) -> None:
        barrier.wait()
        for _ in range(3):
            with Lease(spark, str(tmp_path / "a lease [1]")):
                holders.append(writer_id)
                time.sleep(0.01)
                holder_counts.append(len(holders))
                holders.remove(writer_id)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(run_writer, range(8)))
    assert holder_counts == [1] * 24


def test_acquire_times_out_while_holder_is_alive(spark, tmp_path, short_silence):
    with Lease(spark, str(tmp_path)) as lease:
        for timeout in ("0", "3"):
            with settings(spark, {PATIENCE_SETTING: timeout}), pytest.raises(StoreBusy):
                Lease(spark, str(tmp_path)).__enter__()
        lease.confirm()
    with settings(spark, {PATIENCE_SETTING: "0"}), Lease(spark, str(tmp_path)):
        pass


def test_another_process_holds_lease_until_killed(spark, tmp_path, short_silence):
    command = [sys.executable, "-c", LEASE_HOLDER_SCRIPT, str(tmp_path)]
    pipe = subprocess.PIPE
    with subprocess.Popen(
        command, stdin=pipe, stdout=pipe, cwd=Path(__file__).parents[1]
    ) as proc:
        assert b"held\n" in proc.stdout
        with settings(spark, {PATIENCE_SETTING: "3"}), pytest.raises(StoreBusy):
            Lease(spark, str(tmp_path)).__enter__()
        proc.kill()
    with settings(spark, {PATIENCE_SETTING: "30"}), Lease(
        spark, str(tmp_path)
    ) as lease:
        lease.confirm()
    assert (tmp_path / "0.revoked").exists()


def test_writer_without_heartbeat_loses_lease_and_cannot_commit(
    make_dataset, open_store, short_silence, monkeypatch
):
    monkeypatch.setattr(Lease, "_keep_signing", lambda *_: None)
    posts = make_dataset(stored_posts=[make.stored_post("p", 1)])["stored_posts"]
    with open_store().exclusive(POSTS) as stalled_store:
        new_posts = stalled_store.unstored(POSTS, posts)
        assert open_store().append_new(POSTS, posts).count() == 1
        with pytest.raises(LeaseLost):
            stalled_store.table(POSTS).append(new_posts)
    assert open_store().posts().count() == 1


def test_concurrent_loaders_do_not_duplicate_comments(make_dataset, open_store):
    comments = [make.comment(str(n)) for n in range(20)]
    pages = [make.comment_page(depth, "p", comments) for depth in (1, 2)]
    captures = make_dataset(comment_pages=pages)["comment_pages"]

    def load(depth: int) -> int:
        return load_pages(open_store(), captures.filter(f"depth = {depth}"))[1].count()

    with ThreadPoolExecutor(3) as pool:
        assert sorted(pool.map(load, [1, 2, 1])) == [0, 0, 20]
    assert collect_sorted(open_store().comments(), "comment_id") == sorted(
        zip(map(str, range(20)))
    )
