"""Shared helpers for loading a data folder's inbox into existing tables or an empty warehouse."""

from pyspark.sql import SparkSession

from quayhouse.plans.batch import Plan
from quayhouse.plans.load import load
from quayhouse.sources.inbox import Selection, open_inbox
from quayhouse.warehouse.setup import create_empty_warehouse, create_working_copy
from quayhouse.warehouse.store import Snapshot


def merge_inbox_into_stored(
    spark: SparkSession, data_dir: str, *plans: Plan, family: str | None = None
) -> Snapshot:
    """Merge the inbox into a working copy of the existing tables using `plans`, and return the new snapshot."""
    return load(
        create_working_copy(spark, data_dir),
        open_inbox(spark, data_dir).files(Selection(family=family)),
        plans,
    ).after


def build_from_inbox(
    spark: SparkSession, data_dir: str, *plans: Plan, family: str | None = None
) -> Snapshot:
    """Load the inbox into an empty warehouse using `plans`, and return the new snapshot."""
    return load(
        create_empty_warehouse(spark),
        open_inbox(spark, data_dir).files(Selection(family=family)),
        plans,
    ).after
