"""Tests for delimited files on disk: split reads, idempotent loads and lossless export."""

import csv
import io
import random
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedmill.backfill.inventory import profile_folder, extract_listed_authors
from feedmill.sources import delimited
from tests import samples as make
from tests.support import make_df, collect_sorted, settings

SEPARATORS = [delimited.COMMA, delimited.TAB]


def generate_special_char_rows(count: int = 600) -> list[tuple[str, str, str]]:
    """Generate synthetic rows full of characters that need escaping in delimited files."""
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        ",",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "#",
        "'",
        "a",
        "云",
        "🎈",
        "null",
    ]
    return [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3))
        for _ in range(count)
    ]


def write_file(path, separator, rows, encoding="utf-8-sig"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, delimiter=separator).writerows(rows)


@pytest.mark.parametrize("separator", SEPARATORS)
def test_reads_records_across_split_boundaries(spark, tmp_path, separator):
    rows = generate_special_char_rows()
    write_file(tmp_path / "deep" / "tricky.csv", separator, rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        record = F.col("record")
        parsed_df = delimited.read_records(spark, str(tmp_path), separator).select(
            "record_no",
            delimited.split_fields(record, separator),
            delimited.parse_record_to_struct(
                record, separator, ["a", "b", "c", "absent"]
            ),
        )
        assert sorted(map(tuple, parsed_df.collect())) == [
            (record_no, list(row), (*[field or None for field in row], None))
            for record_no, row in enumerate(rows)
        ]


@pytest.mark.parametrize(
    ("separator", "split_bytes"), [(",", 61), ("\t", 200), ("\t", 10**6)]
)
def test_quote_handling_matches_csv_module(spark, tmp_path, separator, split_bytes):
    """Parse files of random characters to cover unescaped, doubled and misplaced quotes."""
    rng, expected = random.Random(split_bytes), []
    for name in "abc":
        tokens = rng.choices(['"', '"', ",", "\t", "\n", "\r\n", "a", " ", "云"], k=900)
        # The last line leaves no quoted field unterminated, regardless of the parser's state.
        text = "".join(tokens) + '\nend"\n'
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
        records = csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        for record_no, fields in enumerate(records):
            struct_values = tuple(
                field or None for field in [*fields, "", "", "", ""][:4]
            )
            expected.append((f"{name}.csv", record_no, fields or [""], struct_values))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        parsed_df = delimited.read_records(spark, str(tmp_path), separator).select(
            *("path", "record_no", delimited.split_fields(F.col("record"), separator)),
            delimited.parse_record_to_struct(F.col("record"), separator, "wxyz"),
        )
        assert sorted(map(tuple, parsed_df.collect())) == expected


@pytest.mark.parametrize("separator", SEPARATORS)
def test_export_round_trips_through_spark_and_csv_module(spark, tmp_path, separator):
    rows = generate_special_char_rows()
    source_df = make_df(spark, "a string, b string, c string", rows)
    delimited.append_delimited(source_df, str(tmp_path), separator)
    reloaded_df = delimited.read_delimited(
        spark, str(tmp_path), separator, dict(source_df.dtypes)
    )
    assert collect_sorted(reloaded_df) == sorted(rows)

    csv_rows = []
    for part in tmp_path.glob("*.csv"):
        with part.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file, delimiter=separator)
        assert header == ["a", "b", "c"]
        csv_rows += map(tuple, records)
    assert sorted(csv_rows) == sorted(rows)


@pytest.fixture
def old_files(tmp_path):
    folder = tmp_path / "old files"
    post = [
        "1",
        "7.0",
        "writer",
        "2022-04-01 10:00",
        "",
        "",
        "two\nlines",
        "",
        "",
        "",
        "1.5万",
    ]
    profiles = [
        [""] * 23,
        ["7", "", "writer"],
        ["7", "", "writer"],
        ["-1", "", "nobody"],
    ]
    write_file(folder / "users_info-20220401.csv", ",", profiles)
    write_file(
        folder / "posts-20220402.csv", "\t", [make.POST_HEADER, post, make.POST_HEADER]
    )
    write_file(folder / "posts-20220231.csv", "\t", [make.POST_HEADER, post])
    write_file(
        folder / "fans-20220403.csv", "\t", [["followers_id", *make.ACCOUNT_HEADER]]
    )
    write_file(
        folder / "week_top_100.csv",
        ",",
        [["uid", "name"], ["7", "a,b"], ["", "c"], ["7", ""]],
    )
    return folder


def make_post_lines(count: int) -> list[str]:
    posts = [
        f"{mid}\t7\twriter\t2022-04-01 10:00\t\t\ttext {mid}" for mid in range(count)
    ]
    return ["\t".join(make.POST_HEADER), *posts]


def test_unterminated_quote_raises_error_with_file_name(spark, tmp_path):
    text = "\n".join(make_post_lines(10)).replace("text 3", '"open')
    (tmp_path / "posts-20220402.csv").write_text(text)
    with pytest.raises(Exception, match="unpaired quote in posts-20220402.csv"):
        delimited.read_records(spark, str(tmp_path)).collect()


def test_author_lists_require_uid_column(spark, old_files):
    records_df = delimited.read_records(spark, str(old_files / "week_top_100.csv"))
    assert collect_sorted(extract_listed_authors(records_df)) == [(7, 2)]
    write_file(old_files / "month_top_100.csv", ",", [["id"], ["7"]])
    with pytest.raises(ValueError, match="no uid column in .*month_top_100.csv"):
        extract_listed_authors(delimited.read_records(spark, str(old_files)))


def test_empty_file_has_no_records(spark, old_files):
    (old_files / "fans-20220501.csv").touch()
    profile = profile_folder(spark, str(old_files)).filter("size_bytes = 0")
    assert collect_sorted(profile.drop("path")) == [(0, 0, 0, date(2022, 5, 1))]


def test_profile_reports_on_disk_file_stats(spark, old_files):
    profile = profile_folder(spark, str(old_files)).filter(
        "endswith(path, 'posts-20220402.csv')"
    )
    size = (old_files / "posts-20220402.csv").stat().st_size
    assert collect_sorted(profile.drop("path")) == [(3, 4, size, date(2022, 4, 2))]
