"""Tests for account erasure, store synchronization, and backfill reconciliation."""

from datetime import date, timedelta

import pytest
from feedmill.backfill.queries import backfill_reconcile
from feedmill.cli import main
from feedmill.operators import novelty, picking
from feedmill.sources.dataset import Dataset
from feedmill.store.erasure import check_only_erased
from tests import samples as make
from tests.support import make_df, collect_sorted, sum_shuffle_metric

LATER = make.CRAWLED_AT + timedelta(days=1)


def test_erase_removes_only_account_and_dependent_records(
    spark, make_dataset, tmp_path
):
    dataset = make_dataset(
        stored_ranks=[make.stored_rank(5), make.stored_rank(1), make.stored_rank(1)],
        stored_edges=[
            make.stored_edge(1, 5),
            make.stored_edge(5, 2),
            make.stored_edge(1, 2),
        ],
        stored_posts=[
            make.stored_post("theirs", 5),
            make.stored_post("theirs", 1, crawled_at=LATER),
            make.stored_post("other", 1),
        ],
        stored_comments=[
            make.stored_comment("under", "theirs"),
            make.stored_comment("deeper", "under", depth=2),
            make.stored_comment("own", "other", uid=5),
            make.stored_comment("answer", "own", depth=2),
            make.stored_comment("moved", "theirs"),
            make.stored_comment("moved", "other", crawled_at=LATER),
        ],
        completion_log=[
            make.completion_record(5, "post"),
            make.completion_record(5, "second"),
        ],
    )
    (tmp_path / "accounts.csv").write_text("uid\n5\n")

    def run_erase(source_dir: str, name: str) -> list[tuple]:
        path_args = [
            "--accounts",
            f"{tmp_path}/accounts.csv",
            "--output",
            f"{tmp_path}/{name}-report",
        ]
        main(["erase", "--data", source_dir, *path_args, f"{tmp_path}/{name}"])
        return collect_sorted(spark.read.parquet(f"{tmp_path}/{name}-report"))

    assert run_erase(dataset.folder, "once") == [
        ("completion_log", "5", "account", 2),
        ("stored_comments", "answer", "parent", 1),
        ("stored_comments", "deeper", "parent", 1),
        ("stored_comments", "own", "account", 1),
        ("stored_comments", "under", "parent", 1),
        ("stored_edges", "fans/1/5", "account", 1),
        ("stored_edges", "fans/5/2", "account", 1),
        ("stored_posts", "theirs", "account", 2),
        ("stored_ranks", "20220418/week/1/5", "account", 1),
    ]
    remaining = Dataset(spark, f"{tmp_path}/once")
    assert (
        collect_sorted(remaining["stored_comments"], "comment_id") == [("moved",)] * 2
    )
    assert collect_sorted(remaining["stored_ranks"], "uid") == [(1,)] * 2
    assert run_erase(remaining.folder, "twice") == []


def test_repair_log_reopens_entries_from_earlier_log(make_dataset, open_store):
    dataset = make_dataset(
        completion_log=[
            make.completion_record(uid, info_type)
            for uid in (1, 2)
            for info_type in ("post", "second")
        ],
        feed_pages=[make.feed_page(1, [make.item("a")]), make.feed_page(2)],
    )
    store = open_store(dataset)
    main(
        [
            "repair-log",
            "--store",
            store.root,
            "--earlier",
            dataset.folder,
            "--data",
            dataset.folder,
        ]
    )
    assert collect_sorted(store.completions(), "uid", "info_type") == [
        (2, "post"),
        (2, "second"),
    ]


@pytest.mark.parametrize("left", [["a", "b", "b"], ["b"]])
def test_erasure_audit_fails_when_too_few_or_too_many_rows_are_deleted(spark, left):
    before_df, erased_df, after_df = (
        make_df(spark, "mid string", zip(ids)) for ids in ("abb", "a", left)
    )
    with pytest.raises(ValueError, match="1 records"):
        check_only_erased(before_df, erased_df, ("mid",), after_df)


def test_key_matching_excludes_false_positives(spark, huge):
    ids = [None, 0, *range(20_000)]
    df = make_df(spark, "id bigint", zip(ids))
    keys_df = make_df(spark, "id bigint", zip([None, 2, *range(0, 20_000, 2)]))
    matched_df = picking.resolve_duplicate_keys(
        df, ["id"], lambda subset_df: subset_df.distinct(), keys_df
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 20_000, 2))
    new_df = novelty.recheck_new_rows(df, keys_df, ["id"])
    assert collect_sorted(new_df) == collect_sorted(
        df.filter("id IS NULL OR id % 2 = 1")
    )


def test_reconcile_compares_latest_file_row_with_current_stored_row(
    spark, make_dataset
):
    def make_file_row(mid, nick="writer", **overrides):
        return {
            "mid": mid,
            "uid": "1",
            "nick": nick,
            "date": "2022-04-30 12:00",
            **overrides,
        }

    older_rows = [make_file_row("same", "old")]
    reordered_header = ["x", *make.POST_HEADER[::-1]]
    newer_rows = [
        make_file_row("same", like_count="9"),
        make_file_row("changed", "other", content="x"),
        make_file_row("absent"),
    ]
    dataset = make_dataset(
        export_records=[
            *make.file_records(
                "z/posts-20220501.csv", "\t", make.POST_HEADER, older_rows
            ),
            *make.file_records(
                "a/posts-20220502.csv", "\t", reordered_header, newer_rows
            ),
        ],
        stored_posts=[
            make.stored_post("same", 1, content=""),
            make.stored_post("changed", 1),
        ],
    )
    assert collect_sorted(backfill_reconcile(spark, dataset.folder)) == [
        ("posts", "absent", 1, date(2022, 5, 2), "missing", None),
        ("posts", "changed", 1, date(2022, 5, 2), "differs", "screen_name,content"),
        ("posts", "same", 2, date(2022, 5, 2), "same", None),
    ]
