"""Tests for atomic writes to Parquet tables."""

import csv
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df, get_latest_counts, collect_sorted_tuples
from tillworks.operators.rejects import flag_missing_values
from tillworks.sinks.exports import export_rows
from tillworks.sinks.outbox import build_outbox_rows, outbox_table
from tillworks.sinks.run import Run
from tillworks.sinks.tables import Table, partition_by_id_range
from tillworks.sinks.warehouse import ConcurrentWriteError, Warehouse

ITEMS = Table("items", "id bigint, name string", key=("id",), partition_by="id DIV 10")
OTHERS = Table("others", "id bigint, name string", key=("id",))


@pytest.fixture
def items(spark):
    def create_items_df(*rows: tuple) -> DataFrame:
        return create_df(spark, ITEMS.columns, rows)

    return create_items_df


@pytest.fixture
def stocked(warehouse, items):
    warehouse.execute(Run.append, ITEMS, items((1, "a"), (2, "b"), (11, "c")))
    return warehouse


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.read(ITEMS).columns == ["id", "name"]
    assert warehouse.read(ITEMS).isEmpty()


def test_merge_upserts_whole_rows_and_reports_actions(stocked, items):
    change = stocked.execute(Run.merge, ITEMS, items((2, None), (3, "d"), (21, "e")))
    assert collect_sorted_tuples(change.with_actions()) == [
        (1, "a", "keep"),
        (2, None, "update"),
        (3, "d", "insert"),
        (11, "c", "keep"),
        (21, "e", "insert"),
    ]
    assert collect_sorted_tuples(stocked.read(ITEMS)) == collect_sorted_tuples(
        change.with_actions().drop("action")
    )
    assert get_latest_counts(stocked, ITEMS) == {
        "written": 3,
        "inserted": 2,
        "updated": 1,
    }


def test_merge_rewrites_only_folders_with_updated_rows(stocked, items):
    initial_folders = set(stocked.version().tables["items"].folders())
    for name in ("inserted", "updated"):
        stocked.execute(Run.merge, ITEMS, items((3, name)))
        assert initial_folders < set(stocked.version().tables["items"].folders())

    stocked.execute(Run.merge, ITEMS, items((2, "x")))
    (unchanged_folder,) = initial_folders & set(
        stocked.version().tables["items"].folders()
    )
    assert unchanged_folder.endswith("part=1")
    assert collect_sorted_tuples(stocked.read(ITEMS)) == [
        (1, "a"),
        (2, "x"),
        (3, "updated"),
        (11, "c"),
    ]


def test_merge_replaces_duplicate_keys_in_paths_with_special_characters(
    spark, tmp_path, items
):
    warehouse = Warehouse(spark, str(tmp_path / "my shop+é"))
    table = replace(ITEMS, name="a b+c")
    for _ in range(2):
        warehouse.execute(Run.append, table, items((-1, "copy"), (1, "copy")))
    warehouse.execute(Run.merge, table, items((-1, "new"), (1, "new")))
    assert collect_sorted_tuples(warehouse.read(table)) == [(-1, "new"), (1, "new")]
    assert get_latest_counts(warehouse, table) == {
        "written": 2,
        "inserted": 0,
        "updated": 2,
    }


def test_merge_deletes_rows_in_window_only_when_source_is_not_empty(stocked, items):
    stocked.execute(Run.merge, ITEMS, items(), F.col("name") >= "b")
    assert stocked.read(ITEMS).count() == 3
    change = stocked.execute(Run.merge, ITEMS, items((3, "d")), F.col("name") >= "b")
    assert collect_sorted_tuples(stocked.read(ITEMS)) == [(1, "a"), (3, "d")]
    assert collect_sorted_tuples(change.deleted()) == [(2, "b"), (11, "c")]


def test_replace_children_deletes_child_rows_without_replacements(stocked, items):
    stocked.execute(
        Run.replace_children,
        ITEMS,
        items((1, "x"), (1, "y")),
        items((1, ""), (11, "")).select("id"),
    )
    assert collect_sorted_tuples(stocked.read(ITEMS)) == [(1, "x"), (1, "y"), (2, "b")]


def test_replace_children_rewrites_only_affected_folders(stocked, items):
    initial_folders = set(stocked.version().tables["items"].folders())
    for child_row in ((3, "first"), (3, "second"), (21, "in a new partition")):
        stocked.execute(
            Run.replace_children, ITEMS, items(child_row), items(child_row).select("id")
        )
        assert initial_folders < set(stocked.version().tables["items"].folders())
    assert collect_sorted_tuples(stocked.read(ITEMS), "id") == [
        (1,),
        (2,),
        (3,),
        (11,),
        (21,),
    ]
    assert collect_sorted_tuples(stocked.read(ITEMS).filter("id = 3")) == [
        (3, "second")
    ]


@pytest.mark.parametrize(("keep_if_empty", "left"), [(True, 3), (False, 0)])
def test_replace_with_empty_input_respects_keep_if_empty(
    stocked, items, keep_if_empty, left
):
    stocked.execute(Run.replace, ITEMS, items(), keep_if_empty)
    assert stocked.read(ITEMS).count() == left


def test_only_new_keys_are_appended(stocked, items):
    stocked.execute(Run.append_new, ITEMS, items((2, "again"), (3, "d")))
    assert collect_sorted_tuples(stocked.read(ITEMS)) == [
        (1, "a"),
        (2, "b"),
        (3, "d"),
        (11, "c"),
    ]


def test_accepted_and_rejected_records_reconcile_with_input(warehouse, items):
    warehouse.execute(
        Run.replace,
        ITEMS,
        flag_missing_values(items((1, "a"), (2, None), (None, None)), "id", "name"),
    )
    assert collect_sorted_tuples(warehouse.read(ITEMS)) == [(1, "a")]
    rejected_rows = collect_sorted_tuples(warehouse.rejects(ITEMS).drop("run_id"))
    assert rejected_rows == [(2, None, ["no_name"]), (None, None, ["no_id", "no_name"])]
    assert get_latest_counts(warehouse, ITEMS) == {
        "read": 3,
        "accepted": 1,
        "rejected": 2,
        "written": 1,
    }


def test_rejected_records_are_stored_by_run_id(warehouse, items):
    for row in ((1, None), (2, "clean"), (3, None)):
        warehouse.execute(Run.append, ITEMS, flag_missing_values(items(row), "name"))
    first_run_id, _, last_run_id = (
        id
        for _, id in collect_sorted_tuples(
            warehouse.run_log().filter("event = 'ended'"), "logged_at", "run_id"
        )
    )
    assert collect_sorted_tuples(warehouse.rejects(ITEMS), "id", "run_id") == [
        (1, first_run_id),
        (3, last_run_id),
    ]
    assert not warehouse.unused_folders()


def test_amendments_are_visible_to_readers_and_writers_without_rewrites(stocked, items):
    initial_folders = stocked.version().tables["items"].folders()
    stocked.execute(Run.amend, ITEMS, items((2, "x"), (3, "d")))
    stocked.execute(Run.amend, ITEMS, items((2, None)))
    assert stocked.version().tables["items"].folders() == initial_folders
    expected = [(1, "a"), (2, None), (3, "d"), (11, "c")]
    assert (
        collect_sorted_tuples(stocked.read(ITEMS))
        == collect_sorted_tuples(stocked.sql("SELECT * FROM {items}"))
        == expected
    )

    stocked.execute(Run.merge, ITEMS, items((3, "merged")))
    assert collect_sorted_tuples(stocked.read(ITEMS)) == [
        (1, "a"),
        (2, None),
        (3, "merged"),
        (11, "c"),
    ]
    assert get_latest_counts(stocked, ITEMS) == {
        "written": 1,
        "inserted": 0,
        "updated": 1,
    }


def test_concurrent_amend_and_merge_on_same_table_conflict(stocked, items):
    with pytest.raises(ConcurrentWriteError), stocked.run("slow") as run:
        run.merge(ITEMS, items((1, "merged")))
        stocked.execute(Run.amend, ITEMS, items((1, "amended")))


def test_compaction_merges_amendments_once_threshold_is_reached(warehouse, items):
    warehouse.execute(Run.append, OTHERS, items(*((id, "old") for id in range(20))))
    for id, expect_unmerged in ((0, True), (1, False)):
        warehouse.execute(Run.amend, OTHERS, items((id, "new")))
        warehouse.execute(Run.compact, OTHERS.name)
        assert (
            bool(warehouse.version().tables[OTHERS.amendments.name]) == expect_unmerged
        )
    assert collect_sorted_tuples(warehouse.read(OTHERS)) == [
        (id, "new" if id < 2 else "old") for id in range(20)
    ]


def test_schema_evolution_retains_added_columns_with_nulls_in_existing_rows(
    spark, stocked, items
):
    evolved_table = ITEMS.with_columns("note string")
    for _ in range(2):
        stocked.execute(
            Run.merge,
            evolved_table,
            create_df(spark, evolved_table.columns, [(2, "b", "new")]),
        )
    stocked.execute(Run.merge, ITEMS, items((1, "x")))
    assert collect_sorted_tuples(stocked.read(ITEMS)) == [
        (1, "x", None),
        (2, "b", "new"),
        (11, "c", None),
    ]


def test_task_failure_leaves_tables_unchanged_and_is_logged(stocked, items):
    failing_df = items((2, "x")).withColumn("name", F.raise_error(F.lit("disk full")))
    with pytest.raises((PySparkException, Py4JJavaError)), stocked.run("doomed") as run:
        run.replace(OTHERS, items((5, "e")))
        run.merge(ITEMS, failing_df)

    assert collect_sorted_tuples(stocked.read(ITEMS)) == [(1, "a"), (2, "b"), (11, "c")]
    assert stocked.read(OTHERS).isEmpty()
    log = stocked.run_log().filter("job = 'doomed'").orderBy("logged_at").collect()
    assert [entry.event for entry in log] == ["started", "failed"]
    assert "disk full" in log[1].message


def test_concurrent_runs_conflict_only_when_writing_same_table(stocked, items):
    with stocked.run("slow") as run:
        run.append(OTHERS, items((5, "e")))
        stocked.execute(Run.append, ITEMS, items((3, "d")))
    assert (stocked.read(ITEMS).count(), stocked.read(OTHERS).count()) == (4, 1)

    with pytest.raises(ConcurrentWriteError), stocked.run("slow") as run:
        run.merge(ITEMS, items((1, "lost")))
        stocked.execute(Run.merge, ITEMS, items((1, "won")))
    assert collect_sorted_tuples(stocked.read(ITEMS).filter("id = 1")) == [(1, "won")]


def test_commit_log_is_sharded_and_tolerates_incomplete_commit(
    warehouse, items, monkeypatch
):
    monkeypatch.setattr("tillworks.sinks.versions.VERSIONS_PER_FOLDER", 2)
    versions_dir = Path(warehouse.root.path) / "_versions"
    for id in (1, 2, 3):
        warehouse.execute(Run.append, ITEMS, items((id, "a")))
    (versions_dir / "000000002").mkdir()
    assert warehouse.version().number == 3

    warehouse.execute(Run.append, ITEMS, items((4, "a")))
    assert collect_sorted_tuples(warehouse.read(ITEMS), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert [
        len(list(folder.glob("*.json"))) for folder in sorted(versions_dir.iterdir())
    ] == [1, 2, 1]


def test_run_log_is_partitioned_by_day(stocked):
    utc_date = F.date_from_unix_date((F.unix_seconds("logged_at") / 86400).cast("int"))
    assert stocked.run_log().filter(F.col("day") == utc_date).count() == 2


def test_reader_keeps_snapshot_when_table_is_replaced(stocked, items):
    snapshot_df = stocked.read(ITEMS)
    stocked.execute(Run.replace, ITEMS, items((9, "z")))
    assert snapshot_df.count() == 3


def test_compaction_preserves_rows_and_reports_unused_folders(stocked, items):
    stocked.execute(Run.append, ITEMS, items((3, "d")))
    rows_before = collect_sorted_tuples(stocked.read(ITEMS))
    stocked.execute(Run.compact, "items")

    assert collect_sorted_tuples(stocked.read(ITEMS)) == rows_before
    assert all(
        len(folders) == 1
        for folders in stocked.version().tables["items"].partitions.values()
    )
    unused_files = {
        file
        for folder in stocked.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    active_files = {
        Path(urlparse(file).path) for file in stocked.read(ITEMS).inputFiles()
    }
    assert (
        unused_files
        and unused_files
        == set(Path(stocked.root.path).rglob("*.parquet")) - active_files
    )


def test_compaction_skips_large_folders(spark, stocked, items, monkeypatch):
    monkeypatch.setattr("tillworks.sinks.run._SMALL_FOLDER_BYTES", 20_000)
    large_df = spark.range(5000).selectExpr("1 AS id", "sha1(string(id)) AS name")
    (large_folder,) = stocked.execute(Run.append, ITEMS, large_df).written.folders()
    stocked.execute(Run.append, ITEMS, items((3, "d")))
    stocked.execute(Run.compact, "items")

    folders = stocked.version().tables["items"].partitions["0"]
    assert len(folders) == 2 and large_folder in folders
    assert stocked.read(ITEMS).count() == 5004


def test_high_parallelism_writes_few_files_per_partition(spark, warehouse):
    df = spark.range(0, 4000, numPartitions=40).selectExpr(
        "id % 20 AS id", "string(id) AS name"
    )
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        warehouse.execute(Run.append, ITEMS, df)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert warehouse.read(ITEMS).count() == 4000
    assert len(warehouse.read(ITEMS).inputFiles()) < 40


def test_id_range_partitions_are_bounded_in_width_and_count(spark):
    ids_df = spark.range(1, 200_000).selectExpr(
        "bigint(pow(2, id / 200000 * 62)) AS id"
    )
    partitions_df = ids_df.selectExpr("id", f"{partition_by_id_range('id')} AS block")
    assert partitions_df.filter(
        "block > id OR id - block > greatest(pow(2, 18), id / 32)"
    ).isEmpty()
    assert partitions_df.select("block").distinct().count() < 1400


def test_sql_reads_tables_and_run_log(stocked):
    result_df = stocked.sql(
        "SELECT count(*), (SELECT count(*) FROM {run_log}) FROM {items} WHERE id < 10"
    )
    assert collect_sorted_tuples(result_df) == [(2, 2)]
    with pytest.raises(LookupError):
        stocked.sql("FROM {unknown}")


def test_idempotency_key_depends_only_on_call_and_cause(warehouse, items):
    def enqueue_calls(run: Run, df: DataFrame) -> None:
        run.append_new(
            outbox_table("test"),
            build_outbox_rows(
                run, df, "POST", "things", F.struct("name"), cause=["id"]
            ),
        )

    warehouse.execute(enqueue_calls, items((1, "a"), (2, "a")))
    warehouse.execute(enqueue_calls, items((2, "a"), (2, "b")))
    queued_calls = collect_sorted_tuples(
        warehouse.read(outbox_table("test")), "sequence", "payload"
    )
    assert queued_calls == [
        (1, '{"name":"a"}'),
        (1, '{"name":"a"}'),
        (2, '{"name":"b"}'),
    ]


def test_csv_export_writes_header_and_does_not_overwrite(spark, tmp_path):
    df = create_df(spark, "name string, ids array<int>", [(' say "hi",\nthen', [1, 2])])
    output_dir = tmp_path / "report"
    export_rows(df, str(output_dir), "csv")
    (file,) = output_dir.glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines(True))) == [
        ["name", "ids"],
        [' say "hi",\nthen', "[1,2]"],
    ]
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        export_rows(df, str(output_dir), "csv")
