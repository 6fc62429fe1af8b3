"""Feed monitoring: track duplicate file deliveries and file counts per production hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from quayhouse.functions import dates, file_names
from quayhouse.model import tables
from quayhouse.model.fields import BIGINT, BOOLEAN, INT, STRING, derived
from quayhouse.model.tables import Table
from quayhouse.operators.joins import broadcast_or_shuffle, union_all
from quayhouse.operators.merges import Changes
from quayhouse.scratch import materialize_with_count, work_folder
from quayhouse.sources.inbox import day_files, open_inbox
from quayhouse.streaming.runner import BY_BACKLOG, StreamJob, replay
from quayhouse.warehouse.setup import create_empty_warehouse, create_working_copy
from quayhouse.warehouse.store import Run

DELIVERED_CONTENTS = Table(
    "delivered_contents",
    derived(STRING, "file_name", "digest"),
    key=("file_name", "digest"),
)

DELIVERY_LOG = Table(
    "delivery_log",
    derived(STRING, "file_name"),
    derived(BIGINT, "deliveries", "distinct_contents"),
    derived(STRING, "first_folder"),
    derived(DateType(), "first_landed_day"),
    derived(BOOLEAN, "already_logged"),
)

HOURLY_FILES = Table(
    "hourly_files",
    derived(STRING, "family"),
    derived(INT, "date_key", "hour"),
    derived(BIGINT, "files", "late_files", "max_lag_seconds"),
    key=("family", "date_key", "hour"),
)

LATE_AFTER_SECONDS = 24 * 3600


def _log_deliveries(run: Run, files: DataFrame) -> None:
    """Upsert the delivery log. Seen names and digests never expire, so they are kept in tables, not executor memory."""
    deliveries_by_digest = (
        day_files(files)
        .groupBy("file_name", F.expr("coalesce(sha2(content, 256), '') AS digest"))
        .agg(
            F.expr("count(1) AS deliveries"),
            F.expr("min(folder) AS first_folder"),
            F.expr("CAST(min(landed_at) AS DATE) AS first_landed_day"),
        )
    )
    with work_folder(run.warehouse.spark) as scratch_dir:
        incoming = materialize_with_count(
            deliveries_by_digest, "deliveries", scratch_dir
        )
        incoming_names = broadcast_or_shuffle(
            incoming.rows.select("file_name"), 2 * incoming.count
        )
        incoming_digests = incoming.rows.select(*DELIVERED_CONTENTS.key)
        existing_digests = run.before.read(DELIVERED_CONTENTS, among=incoming_names)
        run.apply(
            DELIVERED_CONTENTS,
            Changes(
                incoming_digests.join(
                    existing_digests, list(DELIVERED_CONTENTS.key), "left_anti"
                )
            ),
        )
        partial_aggregates = [
            incoming.rows,
            run.written(DELIVERED_CONTENTS).selectExpr(
                "file_name", "1L AS distinct_contents"
            ),
            run.before.read(tables.FILE_LOG, among=incoming_names).selectExpr(
                "file_name", "true AS already_logged"
            ),
            run.before.read(DELIVERY_LOG, among=incoming_names),
        ]
        log_entries = (
            union_all(partial_aggregates)
            .groupBy("file_name")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("deliveries", "distinct_contents")
                ),
                *(
                    F.min(name).alias(name)
                    for name in ("first_folder", "first_landed_day")
                ),
                F.expr("count_if(already_logged) > 0 AS already_logged"),
            )
        )
        run.apply(DELIVERY_LOG, Changes(log_entries))


def _count_by_hour(files: DataFrame) -> DataFrame:
    """Count files by family and production hour. There is no watermark: state grows by at most two rows per hour."""
    date_args = (
        f"{dates.year_of('date_key')}, {dates.month_of('date_key')}, date_key % 100"
    )
    produced_at_expr = f"try_make_timestamp_ntz({date_args}, hour, minute, second)"
    return (
        day_files(files)
        .selectExpr(
            "family",
            "landed_at",
            f"{file_names.named_date_key('file_name')} AS date_key",
            f"CAST(split({file_names.named_time('file_name')}, '[:.]') AS ARRAY<INT>) AS clock",
        )
        .selectExpr("*", "clock[0] AS hour", "clock[1] AS minute", "clock[2] AS second")
        .where(
            f"{dates.is_calendar_date('date_key')} AND hour < 24 AND minute < 60 AND second < 60"
        )
        .withColumn(
            "lag",
            F.expr(
                f"({dates.epoch_microseconds('landed_at')} - {dates.epoch_microseconds(produced_at_expr)}) / 1000000BD"
            ),
        )
        .groupBy(*HOURLY_FILES.key)
        .agg(
            F.expr("count(1) AS files"),
            F.expr(f"count_if(lag > {LATE_AFTER_SECONDS}) AS late_files"),
            F.expr("max(CAST(floor(lag) AS BIGINT)) AS max_lag_seconds"),
        )
    )


DELIVERY_LOG_JOB = StreamJob(_log_deliveries)
HOURLY_FILES_JOB = StreamJob(
    lambda run, hourly_counts: run.apply(HOURLY_FILES, Changes(hourly_counts)),
    _count_by_hour,
    unread=("content",),
)


def stream_ingestion_log(
    spark: SparkSession, data_dir: str, files_per_batch: int = BY_BACKLOG
) -> DataFrame:
    """Detect duplicate deliveries with no time limit, keeping one log entry per file name.

    Returns each name's delivery count, distinct content count, first delivery, and whether it was already logged.
    """
    snapshot = replay(
        DELIVERY_LOG_JOB,
        open_inbox(spark, data_dir),
        create_working_copy(spark, data_dir),
        files_per_batch,
    )
    return snapshot.read(DELIVERY_LOG).drop("updated_at")


def stream_hourly_files(
    spark: SparkSession, data_dir: str, files_per_batch: int = BY_BACKLOG
) -> DataFrame:
    """Aggregate the feed by event time. Files that arrive days late still count toward their production hour.

    Returns, per family and hour, the file count, the number that arrived over a day late, and the maximum lag.
    """
    snapshot = replay(
        HOURLY_FILES_JOB,
        open_inbox(spark, data_dir),
        create_empty_warehouse(spark),
        files_per_batch,
    )
    return snapshot.read(HOURLY_FILES).drop("updated_at")
