"""Tests for warehouse commits, initialization, the calendar dimension and exports."""

import datetime
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from quayhouse import scratch
from quayhouse.model import tables
from quayhouse.model.codes import CODE_DIMENSIONS
from quayhouse.model.fields import BIGINT, STRING, derived
from quayhouse.operators.merges import Changes
from quayhouse.warehouse import setup
from quayhouse.warehouse.calendar import build_calendar_days, populate_calendar
from quayhouse.warehouse.export import run_sql, write_tsv
from quayhouse.warehouse.store import ConcurrentCommitError, Warehouse, open_tables
from tests.compare import assert_rows_equal

NAMES_TABLE = tables.Table("names", derived(BIGINT, "key"), derived(STRING, "name"))
JULY = datetime.date(2025, 7, 1), datetime.date(2025, 7, 31)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def stage_changes(warehouse, rows, removed=()):
    run = warehouse.begin()
    create_df = warehouse.spark.createDataFrame
    run.apply(
        NAMES_TABLE,
        Changes(
            create_df(rows, "key INT, name STRING"),
            create_df([(key,) for key in removed], "key BIGINT"),
        ),
    )
    return run


def names(snapshot):
    return snapshot.read(NAMES_TABLE).drop("updated_at")


def test_changes_are_visible_only_after_commit_and_old_versions_are_retained(warehouse):
    stage_changes(warehouse, [(1, "a"), (2, "b"), (3, "c")]).commit()
    second_run = stage_changes(
        warehouse, [(1, "A"), (3, "C"), (4, "d")], removed=[2, 3, 2]
    )
    assert_rows_equal(names(warehouse.snapshot()), [(1, "a"), (2, "b"), (3, "c")])
    second_run.commit()
    stage_changes(warehouse, [(2, "back")], removed=[4]).commit()
    assert_rows_equal(names(warehouse.snapshot()), [(1, "A"), (2, "back"), (3, "C")])
    assert_rows_equal(names(warehouse.snapshot(2)), [(1, "A"), (3, "C"), (4, "d")])


def test_second_concurrent_commit_fails_and_leaves_table_unchanged(warehouse):
    first_run = stage_changes(warehouse, [(1, "first")])
    second_run = stage_changes(warehouse, [(2, "second")])
    first_run.commit()
    with pytest.raises(ConcurrentCommitError):
        second_run.commit()
    assert_rows_equal(names(warehouse.snapshot()), [(1, "first")])
    assert setup.list_unreferenced_folders(warehouse) == second_run.folders["names"]


def test_data_files_are_not_rewritten_until_compaction(warehouse):
    (base_folder,) = (
        stage_changes(warehouse, [(1, "a"), (2, "b")]).commit().folders["names"]
    )
    for i in range(40):
        last_snapshot = stage_changes(warehouse, [(1, str(i))], removed=[2]).commit()
    assert (
        warehouse.snapshot() == last_snapshot
        and last_snapshot.folders["names"][0] == base_folder
        and not setup.list_unreferenced_folders(warehouse)
    )
    assert len(setup.compact(warehouse, [NAMES_TABLE]).folders["names"]) == 1
    assert_rows_equal(
        warehouse.snapshot().read(NAMES_TABLE),
        last_snapshot.read(NAMES_TABLE).collect(),
    )


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    stage_changes(warehouse, [(1, "a")]).commit()
    shutil.copytree(tmp_path / "warehouse", tmp_path / "copy")
    assert all(
        "/copy/" in path
        for path in names(open_tables(spark, str(tmp_path / "copy"))).inputFiles()
    )


def test_initialize_writes_all_tables_and_resets_only_when_requested(
    spark, warehouse, hostile
):
    initial_snapshot = setup.initialize(
        warehouse, open_tables(spark, hostile.location), JULY
    )
    assert len(tables.STAR_TABLE_NAMES) == 44 and (
        len(tables.FACTS),
        len(tables.BRIDGES),
    ) == (17, 3)
    for table_name in tables.STAR_TABLE_NAMES:
        dimension = table_name.removeprefix("dim_")
        is_code_dimension = dimension in CODE_DIMENSIONS
        folder = (
            f"{initial_snapshot.folders['dim_codes'][0]}/dim_name={dimension}"
            if is_code_dimension
            else initial_snapshot.folders[table_name][0]
        )
        parquet_schema = pq.read_schema(
            next(Path(folder.removeprefix("file:")).glob("*.parquet"))
        )
        assert set(initial_snapshot.table(table_name).columns) <= set(
            parquet_schema.names
        )

    assert (
        setup.initialize(warehouse, None, JULY)
        == initial_snapshot
        == warehouse.snapshot()
    )
    assert (
        setup.initialize(warehouse, None, JULY, reset=True)
        .read(tables.INVOICES)
        .isEmpty()
    )


def test_populate_calendar_inserts_only_missing_dates_unless_replacing(warehouse):
    def count_rows_per_load(snapshot):
        return sorted(
            row["count"]
            for row in snapshot.read(tables.CALENDAR)
            .groupBy("updated_at")
            .count()
            .collect()
        )

    populate_calendar(warehouse, datetime.date(2025, 7, 10), datetime.date(2025, 7, 19))
    assert count_rows_per_load(populate_calendar(warehouse, *JULY)) == [10, 21]
    assert count_rows_per_load(
        populate_calendar(
            warehouse, datetime.date(2025, 7, 9), datetime.date(2025, 7, 11), True
        )
    ) == [3, 8, 20]


@pytest.mark.parametrize("days", [(None, JULY[1]), (JULY[0], None), JULY[::-1]])
def test_calendar_rejects_null_or_reversed_date_range(spark, days):
    with pytest.raises(ValueError):
        build_calendar_days(spark, *days)


def test_export_part_files_concatenate_to_tsv_with_single_header(
    spark, hostile, tmp_path, many_partitions
):
    sql = """SELECT code, code, ' "a" ' AS text, NULL AS nothing, code = 'KG' AS flag, 0.50BD AS `a.b`
             FROM DIM_UNIT ORDER BY code_key"""
    write_tsv(run_sql(open_tables(spark, hostile.location), sql), str(tmp_path / "out"))
    assert "".join(
        part_file.read_text() for part_file in sorted((tmp_path / "out").glob("part-*"))
    ).splitlines() == [
        "code\tcode\ttext\tnothing\tflag\ta.b",
        'KG\tKG\t "a" \t\tTrue\t0.50',
        'LB\tLB\t "a" \t\tFalse\t0.50',
        'T\tT\t "a" \t\tFalse\t0.50',
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=fake_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=fake_context
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///shared"
