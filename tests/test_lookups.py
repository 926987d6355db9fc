"""Test that small loads and date-range jobs read only the data they need, avoiding full scans."""

from datetime import timedelta
from itertools import permutations, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill.ingest.boards import get_stored_board_keys
from feedmill.ingest.edges import get_stored_edge_keys
from feedmill.plans.parameters import DEFAULT_DAYS
from feedmill.plans.worklists import get_threads_at_depth
from feedmill.schemas import COMMENT_LEVELS, COMMENTS_L1, INPUT_TABLES, POSTS, to_ddl
from feedmill.store import buckets
from feedmill.store.current import get_current_comments, current_posts
from feedmill.streaming.loads import CommentLoad
from tests import samples as make
from tests.support import make_arrow_table, make_df, append_input_file, collect_sorted

LATER = make.CRAWLED_AT + timedelta(days=1)
LONG_AGO = make.POSTED_AT - timedelta(days=30)


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 500)
    monkeypatch.setattr(buckets, "MAX_BUCKETS", 16)
    monkeypatch.setattr(buckets, "SCANS_BEFORE_COPY", 1)


def stored(spark, table_name: str, rows):
    return spark.createDataFrame(
        make_arrow_table(INPUT_TABLES[table_name], rows),
        to_ddl(INPUT_TABLES[table_name]),
    )


def posts(spark, *rows: dict):
    return stored(spark, "stored_posts", rows)


def comments(spark, parent_col: str, *rows: dict):
    df = stored(spark, "stored_comments", rows).drop("depth")
    return df.withColumnRenamed("parent_id", parent_col)


def test_small_batch_reads_only_matching_buckets(
    spark, make_dataset, open_store, small_buckets, huge
):
    old, new = (
        [make.stored_post(f"{prefix}{n}", 1) for n in range(800)]
        for prefix in ("old", "new")
    )
    store = open_store(make_dataset(stored_posts=old))
    store.append_new(POSTS, posts(spark, *new))
    batch = posts(
        spark, *[make.stored_post(mid, 2) for mid in ("old7", "new7", "unseen")]
    )

    scanned_df, pruned_df = [store.keys_around(POSTS, batch) for _ in range(2)]
    assert scanned_df.count() > 800 and pruned_df.count() < 1600 * 4 / 16
    assert all("/bucket=" in path for path in pruned_df.inputFiles())
    assert len({Path(path).parent for path in pruned_df.inputFiles()}) <= 2 * 3
    assert collect_sorted(store.append_new(POSTS, batch), "mid") == [("unseen",)]
    assert not store.unstored(POSTS, batch).count()


def test_buckets_reflect_new_files_and_rewrites(
    spark, make_dataset, open_store, small_buckets
):
    data = make_dataset(stored_posts=[make.stored_post("old", 1)])
    store = open_store(data)
    keys = make_df(spark, "mid string", zip(["old", "landed", "erased"]))
    store.append_new(POSTS, posts(spark, make.stored_post("erased", 1)))
    assert [collect_sorted(store.unstored(POSTS, keys)) for _ in range(2)] == [
        [("landed",)]
    ] * 2

    append_input_file(data.folder, "stored_posts", [make.stored_post("landed", 1)])
    store.table(POSTS).update(F.col("mid") == "erased", {"mid": F.lit("renamed")})
    assert [collect_sorted(store.unstored(POSTS, keys)) for _ in range(2)] == [
        [("erased",)]
    ] * 2


def test_appends_keep_part_count_and_write_amplification_bounded():
    batches = [f"t/batch={n:010d}-{'added' if n else 'whole'}-{n}" for n in range(1000)]
    snapshots = [
        buckets.build_part_readers(batches[:count], list) for count in range(1, 1001)
    ]
    for count, readers in enumerate(snapshots, start=1):
        assert sum((read() for read in readers.values()), []) == batches[:count]
    part_sizes = {
        name: len(read()) for readers in snapshots for name, read in readers.items()
    }
    assert max(map(len, snapshots)) <= 11 and sum(part_sizes.values()) <= 10 * len(
        batches
    )


def test_streaming_load_stops_scanning_full_history(
    make_dataset, tmp_path, small_buckets
):
    data = make_dataset(
        stored_comments=[make.stored_comment(f"old{n}", "p") for n in range(300)]
    )
    for minute in (3, 2, 1):
        page_comments = [
            make.comment(key, text=str(minute)) for key in (f"old{minute}", "again")
        ]
        append_input_file(
            data.folder,
            "comment_pages",
            [make.comment_page(1, "p", page_comments, minute=minute)],
        )
    job = CommentLoad(data, str(tmp_path / "state"), files_per_batch=1)
    assert collect_sorted(job.catch_up(), "comment_id", "content") == [("again", "1")]
    assert job.store().keys_around(COMMENTS_L1, job.result()).count() < 300 / 4


def test_board_and_edge_keys_are_filtered_before_shuffle(
    spark, make_dataset, open_store, huge, capsys
):
    data = make_dataset(
        stored_ranks=[
            make.stored_rank(uid, field_id=n) for n in range(200) for uid in (1, 2)
        ],
        stored_edges=[
            make.stored_edge(n, account) for n in range(200) for account in (1, 2)
        ],
        board_pages=[make.board_page(2, make.later_board_page(), field_id=7)],
        edge_pages=[make.edge_page(7, [])],
    )
    store = open_store(data)
    edge_keys = get_stored_edge_keys(store, data["edge_pages"])
    edge_keys.explain("formatted")
    assert "Exchange" not in capsys.readouterr().out.partition("===== Subqueries")[0]
    for keys in (edge_keys, get_stored_board_keys(store, data["board_pages"])):
        assert 2 <= keys.count() <= 6


@pytest.fixture
def moving(spark, open_store):
    """Return a store where later appends, some from older crawls, change a key's date or parent."""
    store = open_store()
    initial = [
        ("left", make.POSTED_AT),
        ("came", LONG_AGO),
        ("stays", make.POSTED_AT),
        ("old", LONG_AGO),
    ]
    store.append_new(
        POSTS,
        posts(spark, *[make.stored_post(mid, 1, created_at=ts) for mid, ts in initial]),
    )
    updates = [
        make.stored_post("left", 1, created_at=LONG_AGO, crawled_at=LATER),
        make.stored_post("came", 1, crawled_at=LATER),
        make.stored_post("old", 1, crawled_at=LONG_AGO),
    ]
    store.table(POSTS).append(posts(spark, *updates))
    return store


def threads(store, depth: int) -> list[str]:
    authors_df = make_df(store.spark, "uid bigint", [(1,)])
    return [
        parent_id
        for (parent_id,) in collect_sorted(
            get_threads_at_depth(depth, authors_df, store, DEFAULT_DAYS), "parent_id"
        )
    ]


def test_date_range_reads_only_matching_partitions_and_moved_keys(
    spark, moving, huge, capsys
):
    moving.posts_on(DEFAULT_DAYS).explain("formatted")
    scans = capsys.readouterr().out.split(") Scan parquet")[1:]
    post_scans = [scan for scan in scans if "/_moves/" not in scan]
    assert post_scans and all(
        "PartitionFilters" in scan and "2022-04-29" in scan for scan in post_scans
    )
    assert threads(moving, 1) == ["came", "stays"]

    restored_post = make.stored_post("left", 1, crawled_at=LATER + timedelta(days=1))
    moving.table(POSTS).append(posts(spark, restored_post))
    backdated = {"created_at": F.expr("created_at - INTERVAL 9 DAYS")}
    moving.table(POSTS).update(F.col("mid") == "stays", backdated)
    assert threads(moving, 1) == ["came", "left"]


def test_comment_lookup_by_post_reads_only_matching_buckets(
    spark, moving, small_buckets
):
    initial = [make.stored_comment(key, "came") for key in ("kept", "moved", "sunk")]
    unrelated = [make.stored_comment(f"c{n}", f"p{n}") for n in range(400)]
    moving.append_new(COMMENTS_L1, comments(spark, "mid", *initial, *unrelated))
    for (spec, parent_col), key in zip(COMMENT_LEVELS.values(), ("moved", "sunk")):
        reparented = make.stored_comment(key, "left", crawled_at=LATER)
        moving.table(spec).append(comments(spark, parent_col, reparented))

    assert threads(moving, 2) == ["kept"]
    result = moving.comments_under(make_df(spark, "mid string", [("came",)]), 1)
    assert all("/bucket=" in path or "/_moves/" in path for path in result.inputFiles())
    assert result.count() < 100
    assert collect_sorted(result.filter("parent_id = 'came'"), "comment_id") == [
        ("kept",)
    ]


def generate_load_histories(make_version) -> list[list]:
    """Generate four loads with keys in scope, out of scope or absent, in every crawl order."""
    loads = [[], [], [], []]
    cases = product(product([True, False, None], repeat=4), permutations(range(4)))
    for key, (scope_flags, offsets) in enumerate(cases):
        for load, in_scope, offset in zip(loads, scope_flags, offsets):
            if in_scope is not None:
                load.append(
                    make_version(str(key), in_scope, LATER + timedelta(hours=offset))
                )
    return loads


def test_date_range_read_with_base_table_skips_other_dates(
    spark, make_dataset, open_store, small_buckets, capsys
):
    def make_version(mid, in_scope, crawled_at):
        created_at = make.POSTED_AT if in_scope else LONG_AGO
        return make.stored_post(mid, 1, created_at=created_at, crawled_at=crawled_at)

    def collect_in_range(df):
        current = current_posts(df, "created_at", "crawled_at")
        return collect_sorted(current.filter(DEFAULT_DAYS.covers("created_at")))

    first, second, *appends = generate_load_histories(make_version)
    store = open_store(make_dataset(stored_posts=first + second))
    assert collect_in_range(store.posts_on(DEFAULT_DAYS)) == collect_in_range(
        store.posts()
    )
    for rows in appends:
        store.written().table(POSTS).append(posts(spark, *rows))
        assert collect_in_range(store.posts_on(DEFAULT_DAYS)) == collect_in_range(
            store.posts()
        )

    move_log_paths = sorted(Path(store.root, "_moves").rglob("*"))
    store.posts_on(DEFAULT_DAYS).explain("formatted")
    plan = capsys.readouterr().out
    scans = [
        section.partition("\n\n")[0] for section in plan.split(") Scan parquet")[1:]
    ]
    assert scans and all("/_moves/" in scan or "2022-04-29" in scan for scan in scans)
    assert sorted(Path(store.root, "_moves").rglob("*")) == move_log_paths


def test_comment_lookup_with_base_table_uses_buckets(
    spark, make_dataset, open_store, small_buckets, monkeypatch
):
    def make_version(comment_id, in_scope, crawled_at):
        return make.stored_comment(
            comment_id, "here" if in_scope else "away", crawled_at=crawled_at
        )

    def collect_post_comments(df):
        current = get_current_comments(df, "depth", "parent_id", "crawled_at")
        return collect_sorted(current.filter("depth = 1 AND parent_id = 'here'"))

    monkeypatch.setattr(buckets, "SCANS_BEFORE_COPY", 0)
    first, second, *appends = generate_load_histories(make_version)
    store = open_store(make_dataset(stored_comments=first + second))
    for (spec, parent_col), rows in zip(COMMENT_LEVELS.values(), appends):
        store.table(spec).append(comments(spark, parent_col, *rows))

    result = store.comments_under(make_df(spark, "mid string", [("here",)]), 1)
    assert all("/bucket=" in path or "/_moves/" in path for path in result.inputFiles())
    assert collect_post_comments(result) == collect_post_comments(store.comments())
