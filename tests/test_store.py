"""Test table setup, writes and rewrites in the store."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill.plans.parameters import DEFAULT_DAYS, BoardPeriod
from feedmill.plans.worklists import get_completed_authors
from feedmill.schemas import COMPLETION_LOG
from feedmill.session import defaults
from feedmill.sources import scratch
from feedmill.sources.dataset import Dataset
from feedmill.store.maintenance import validate_compacted_ids, move_period
from feedmill.store.table import COMMIT_MARKER, Table
from tests.support import make_df, collect_sorted, settings


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(
        spark, str(tmp_path / "a table [1]"), {"id": "int", "name": "string"}, ["id"]
    )
    seeded_table.append(make_df(spark, "id int, name string", [(1, "one")]))
    return seeded_table


def test_append_matches_columns_by_name(spark, table):
    assert collect_sorted(
        table.append(make_df(spark, "name string, id int", [("two", 2)]))
    ) == [(2, "two")]
    table.append(make_df(spark, "id int", [(3,)]))
    assert collect_sorted(table.read()) == [(1, "one"), (2, "two"), (3, None)]


def test_declared_schema_rejects_extra_columns_and_type_mismatches(spark, table):
    with pytest.raises(ValueError, match="no column extra"):
        table.append(make_df(spark, "id int, extra int", [(2, 2)]))
    with pytest.raises(ValueError, match="id is int"):
        table.append(make_df(spark, "id string", [("2",)]))


def test_table_without_declared_schema_allows_schema_evolution(spark, tmp_path):
    path = str(tmp_path / "growing")
    with pytest.raises(FileNotFoundError):
        Table(spark, path).read()
    for schema, row in [
        ("a int, b int", (1, 2)),
        ("c int, a int", (3, 4)),
        ("a int", (5,)),
    ]:
        Table(spark, path).append(make_df(spark, schema, [row]))
    assert collect_sorted(Table(spark, path).read()) == [
        (1, 2, None),
        (4, None, 3),
        (5, None, None),
    ]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_null_in_required_column_leaves_table_unchanged(spark, table, write):
    with pytest.raises(Exception, match="required column id is null"):
        write(table, make_df(spark, "id int", [(2,), (None,)]))
    assert collect_sorted(table.read()) == [(1, "one")]


def test_read_ignores_uncommitted_batch(spark, table):
    table.replace(make_df(spark, "id int", [(2,)]))
    (Path(table.batches()[-1]) / COMMIT_MARKER).unlink()
    table.append(make_df(spark, "id int", [(3,)]))
    assert collect_sorted(table.read(), "id") == [(1,), (3,)]


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    before_df = table.read()
    table.replace(make_df(spark, "id int", [(2,)]))
    assert (collect_sorted(before_df, "id"), collect_sorted(table.read(), "id")) == (
        [(1,)],
        [(2,)],
    )


@pytest.mark.parametrize("ids", [["a"], ["a", "b", "b"], ["a", "b", "c"]])
def test_compaction_is_not_committed_when_validation_fails(spark, tmp_path, ids):
    table = Table(spark, str(tmp_path / "comments"))
    before_df = table.append(
        make_df(spark, "comment_id string", [("a",), ("a",), ("b",)])
    )
    invalid_df = make_df(
        spark, "comment_id string", [(comment_id,) for comment_id in ids]
    )
    with pytest.raises(ValueError, match="1 comment ids"):
        table.replace(
            invalid_df, lambda written_df: validate_compacted_ids(before_df, written_df)
        )
    assert table.read().count() == 3


def test_move_period_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path / "ranks"))
    periods = [("week", "20220418"), ("week", "20220424"), ("month", "20220418")]
    table.append(make_df(spark, "period_type string, board_date string", periods))
    source = BoardPeriod("week", "20220418")
    target = BoardPeriod("week", "20220424")
    expected = [("month", "20220418"), ("week", "20220424"), ("week", "20220424")]
    assert [collect_sorted(move_period(table, source, target)) for _ in range(2)] == [
        expected,
        expected,
    ]


@pytest.fixture
def shelves(spark, tmp_path):
    schema = {"id": "int", "name": "string"}
    partition_exprs = {"shelf": "upper(name)"}
    partitioned_table = Table(
        spark, str(tmp_path / "shelves [1]"), schema, ["id"], partition_exprs
    )
    partitioned_table.append(
        make_df(spark, "id int, name string", [(1, "a"), (2, "b/c: *"), (3, None)])
    )
    partitioned_table.append(
        make_df(spark, "id int, name string", [(4, "a"), (5, "z")])
    )
    return partitioned_table


def test_update_rewrites_only_affected_partitions(spark, shelves):
    before_df = shelves.read()
    after_df = shelves.update(F.col("name") == "a", {"name": F.lit("b/c: *")})
    assert collect_sorted(after_df) == [
        (1, "b/c: *"),
        (2, "b/c: *"),
        (3, None),
        (4, "b/c: *"),
        (5, "z"),
    ]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2
    assert collect_sorted(before_df.filter("name = 'a'"), "id") == [(1,), (4,)]

    shelves.append(make_df(spark, "id int, name string", [(6, "a")]))
    after_df = shelves.update(F.col("id").isin(2, 3), {"name": F.lit("new")})
    expected = [
        (1, "b/c: *"),
        (2, "new"),
        (3, "new"),
        (4, "b/c: *"),
        (5, "z"),
        (6, "a"),
    ]
    assert collect_sorted(after_df) == expected


def test_uncommitted_or_unmatched_update_is_a_no_op(shelves):
    before = collect_sorted(shelves.read())
    batches = shelves.batches()
    shelves.update(F.col("id") == 1, {"name": F.lit("z")})
    (Path(shelves.batches()[-1]) / COMMIT_MARKER).unlink()
    assert (
        collect_sorted(shelves.update(F.col("id") == 9, {"name": F.lit("z")})) == before
    )
    assert shelves.batches() == batches


def test_completion_log_read_prunes_partitions_by_stage(spark, open_store, capsys):
    records = [
        (7, stage, DEFAULT_DAYS.start, DEFAULT_DAYS.end) for stage in ("post", "second")
    ]
    schema = "uid bigint, info_type string, start_date date, end_date date"
    open_store().table(COMPLETION_LOG).append(make_df(spark, schema, records))
    completed_df = get_completed_authors(
        open_store().completions(), "second_comment", DEFAULT_DAYS
    )
    completed_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*info_type", capsys.readouterr().out)
    assert collect_sorted(completed_df) == [(7,)]


def test_missing_directory_for_earlier_runs_raises(spark, open_store):
    with pytest.raises(FileNotFoundError):
        open_store(Dataset(spark, f"{open_store().root}/nowhere"))


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    staged_df = scratch.staged(spark.range(3).select(F.col("id") + 1), "numbers")
    assert collect_sorted(staged_df) == [(1,), (2,), (3,)]
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in staged_df.inputFiles())


def test_defaults_are_reverted_and_never_override_user_config(spark):
    conf_key = "spark.sql.codegen.maxFields"
    with defaults(spark, {conf_key: "7"}):
        with defaults(spark, {conf_key: "7"}):
            pass
        assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key, None) is None
    with settings(spark, {conf_key: "9"}), defaults(spark, {conf_key: "7"}):
        assert spark.conf.get(conf_key) == "9"
