"""End-to-end CLI tests, from captures and an author file to a report."""

import pytest

from feedmill.cli import main
from tests import samples as make
from tests.support import collect_sorted

DATES = ["--start-date", "2022-04-29", "--end-date", "2022-05-01"]


def test_collect_then_report(spark, make_dataset, tmp_path):
    data = make_dataset(
        feed_pages=[make.feed_page(1, [make.item("p", counts=(0, 4, 0))])],
        long_texts=[make.long_text("p")],
        comment_pages=[make.comment_page(1, "p", [make.comment("c")])],
    )
    (tmp_path / "authors.csv").write_text("name,uid\nsomeone,1\n")
    store_args = ["--store", f"{tmp_path}/store"]
    snapshot_args = ["--data", f"{tmp_path}/snapshot"]

    author_args = [
        "--authors",
        f"{tmp_path}/authors.csv",
        "--stages",
        "first_comment",
        "post",
    ]
    main(["collect", *store_args, "--data", data.folder, *DATES, *author_args])
    main(["snapshot", *store_args, *snapshot_args])
    main(
        ["query", "comment_coverage", *snapshot_args, "--output", f"{tmp_path}/report"]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/report")) == [
        ("p", 1, 4, 1, 0, 3, 0.25)
    ]


def test_setup_move_period_and_export_comments(make_dataset, open_store, tmp_path):
    data = make_dataset(
        stored_ranks=[make.stored_rank(1)],
        stored_comments=[make.stored_comment("c", "p", content='a\t"b"')],
    )
    store_args = ["--store", open_store().root]
    main(["setup", *store_args, "--earlier", data.folder])
    main(["move-period", *store_args, "2022-04-18", "2022-04-24"])
    main(["export-comments", *store_args, f"{tmp_path}/files"])

    assert collect_sorted(open_store().ranks(), "board_date") == [("20220424",)]
    exported = "".join(part.read_text() for part in tmp_path.glob("files/*.csv"))
    assert 'c\t1\tp\t2022-04-30 12:00:00\t900\treader\t"a\t""b"""\t\n' in exported


def test_wrong_date_format_for_period_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "collect",
                "--store",
                "s",
                "--data",
                "d",
                *DATES,
                "--board-date",
                "2022-04",
            ]
        )
    assert "does not match format" in capsys.readouterr().err
