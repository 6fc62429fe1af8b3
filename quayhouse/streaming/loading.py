"""Incrementally load all warehouse tables as files arrive."""

from pyspark.sql import DataFrame, SparkSession

from quayhouse.plans.load import merge_files
from quayhouse.sources.inbox import open_inbox
from quayhouse.streaming.runner import BY_BACKLOG, StreamJob, replay, spread_batch
from quayhouse.warehouse import views
from quayhouse.warehouse.setup import create_working_copy

LOAD_JOB = StreamJob(lambda run, files: merge_files(run, spread_batch(files)))


def stream_load(
    spark: SparkSession, data_dir: str, files_per_batch: int = BY_BACKLOG
) -> DataFrame:
    """Stream the inbox into every warehouse table without waiting for the end-of-day batch.

    Runs the batch load on each micro-batch. The final state matches a batch run because conflicts are resolved
    by load order, not arrival order. Returns every invoice and shipment with its final source file.
    """
    return views.union_headers(
        replay(
            LOAD_JOB,
            open_inbox(spark, data_dir),
            create_working_copy(spark, data_dir),
            files_per_batch,
        )
    )
