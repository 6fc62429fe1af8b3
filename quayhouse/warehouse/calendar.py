"""The calendar dimension."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from quayhouse.model import tables
from quayhouse.operators.merges import Changes
from quayhouse.warehouse.store import Snapshot, Warehouse

# Hard-coded so that the names are locale-independent.
MONTH_NAMES = "January February March April May June July August September October November December"
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


def build_calendar_days(
    spark: SparkSession, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Build one row per day in an inclusive date range. `day_of_week` is 1 for Monday."""
    if start is None or end is None or start > end:
        raise ValueError(f"Not a range of days: {start} to {end}")
    days = spark.range(0, (end - start).days + 1, 1, 1).selectExpr(
        f"date_add(DATE '{start}', CAST(id AS INT)) AS day"
    )
    return days.selectExpr(
        "year(day) * 10000 + month(day) * 100 + dayofmonth(day) AS date_key",
        "day AS calendar_date",
        "year(day) AS year",
        "quarter(day) AS quarter",
        "month(day) AS month",
        "dayofmonth(day) AS day_of_month",
        "weekday(day) + 1 AS day_of_week",
        f"split('{MONTH_NAMES}', ' ')[month(day) - 1] AS month_name",
        f"split('{DAY_NAMES}', ' ')[weekday(day)] AS day_name",
    )


def compute_calendar_changes(
    snapshot: Snapshot, start: datetime.date, end: datetime.date, replace: bool = False
) -> Changes:
    """Return the changes that insert a range's missing days or, with `replace`, delete and reload the range."""
    days = build_calendar_days(snapshot.spark, start, end)
    existing_days = snapshot.read(tables.CALENDAR).where(
        f"calendar_date BETWEEN DATE '{start}' AND DATE '{end}'"
    )
    if replace:
        return Changes(days, existing_days)
    return Changes(days.join(existing_days.select("date_key"), "date_key", "left_anti"))


def populate_calendar(
    warehouse: Warehouse,
    start: datetime.date,
    end: datetime.date,
    replace: bool = False,
) -> Snapshot:
    run = warehouse.begin()
    run.apply(
        tables.CALENDAR, compute_calendar_changes(run.before, start, end, replace)
    )
    return run.commit()
