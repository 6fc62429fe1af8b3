"""Tests for cluster behavior: physical plans, data skew, task retries and concurrent jobs."""

import threading

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayhouse.model import tables
from quayhouse.operators.joins import join_group_aggregate
from quayhouse.plans import headers, operations
from quayhouse.plans.load import load
from quayhouse.reports import receivables, transport
from quayhouse.session import run_concurrently
from quayhouse.sources.documents import read_documents
from quayhouse.sources.inbox import Selection, open_inbox
from quayhouse.warehouse import views
from quayhouse.warehouse.setup import create_empty_warehouse, create_working_copy
from quayhouse.warehouse.store import Run
from tests.brute_force import facts as plain
from tests.compare import assert_rows_equal


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_file_filters_are_pushed_down_and_xml_is_parsed_once(spark, hostile, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    files_df = open_inbox(spark, hostile.location).files(
        Selection("20250731", "20250731", "AR")
    )
    plan = get_executed_plan(read_documents(files_df).where("shipment_ref IS NOT NULL"))
    assert (
        "GreaterThanOrEqual(folder,20250731)" in plan
        and "StringStartsWith(file_name,AR_)" in plan
    )
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_report_prunes_unused_columns(spark, hostile, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "local_vat" not in get_executed_plan(
        receivables.receivables_aging(spark, hostile.location)
    )


@pytest.mark.parametrize(
    "report",
    [
        receivables.top_debtors,
        receivables.shipment_billing_status,
        transport.route_breaks,
        transport.milestone_delays,
    ],
)
def test_report_plan_has_no_cross_join_single_partition_or_broadcast(
    spark, hostile, many_partitions, report
):
    plan = get_executed_plan(report(spark, hostile.location))
    assert not any(
        keyword in plan
        for keyword in ("Cartesian", "NestedLoop", "SinglePartition", "Broadcast")
    )


def test_replacement_rows_are_written_without_shuffle(spark, hostile, monkeypatch):
    original_apply, plans = Run.apply, {}

    def apply_spy(run, table, changes, **metrics):
        plans[table] = get_executed_plan(changes.rows)
        return original_apply(run, table, changes, **metrics)

    monkeypatch.setattr(Run, "apply", apply_spy)
    load(
        create_empty_warehouse(spark),
        open_inbox(spark, hostile.location).files(),
        [operations.CONTAINERS, headers.INVOICES],
    )
    assert not any(
        "Exchange hashpartitioning" in plans[table]
        for table in (tables.CONTAINERS, tables.INVOICES)
    )


def test_join_group_aggregate_splits_skewed_partition(
    spark, many_partitions, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    totals_df = join_group_aggregate(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).agg(F.sum("id"), F.sum("count"))
    assert_rows_equal(totals_df, [(sum(range(90_000)), 30_000**2 + 60_000)])
    assert "skew=true" in get_executed_plan(totals_df)


def test_load_is_correct_after_task_retries(spark, hostile):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    files_df = open_inbox(spark, hostile.location).files()
    result = load(
        create_working_copy(spark, hostile.location),
        files_df.mapInArrow(fail_first_attempt, files_df.schema),
        [headers.INVOICES],
    )
    assert result.notes["last_run"]["files"] == len(hostile.files)
    assert_rows_equal(views.invoices(result.after), plain.load_invoices(hostile))


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def run_job(name):
        sc.setLocalProperty("test.own", name)
        barrier.wait()
        return sc.getLocalProperty("test.own"), sc.getLocalProperty("test.inherited")

    sc.setLocalProperty("test.inherited", "group")
    assert run_concurrently(spark, [lambda: run_job("a"), lambda: run_job("b")]) == [
        ("a", "group"),
        ("b", "group"),
    ]
