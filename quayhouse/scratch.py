"""Materialize intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayhouse.filesystem import TempFolder
from quayhouse.operators.joins import (
    broadcast_if_small,
    broadcast_or_shuffle,
    is_broadcastable,
)

# No _SUCCESS marker is needed: a directory is only read after its write has returned or a commit references it.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class CountedFrame:
    """A materialized DataFrame and its row count, used to bound the size of DataFrames derived from it."""

    rows: DataFrame
    count: int

    def few(self, derived_df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the count allows. Expects narrow rows, at most two per counted row."""
        return broadcast_if_small(derived_df, 2 * self.count)

    def key_set(self, keys_df: DataFrame) -> DataFrame:
        """Like `few`, for semi join keys. Keys too numerous to broadcast are deduplicated to avoid hot-key skew."""
        return self.few(
            keys_df if is_broadcastable(2 * self.count) else keys_df.distinct()
        )


class CountedBatch(CountedFrame):
    """A batch joined to wide tables whose size Spark cannot estimate, so only the row count can enable a broadcast."""

    def few(self, derived_df: DataFrame) -> DataFrame:
        return broadcast_or_shuffle(derived_df, 2 * self.count)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="quayhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under `parent`, which defaults to the scratch root."""
    return f"{parent or get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def work_folder(spark: SparkSession) -> TempFolder:
    """Return a temporary directory for results that are only needed inside the `with` block."""
    return TempFolder(spark, get_scratch_root(spark))


def write_with_metrics(
    rows: DataFrame,
    folder: str,
    partitioned_by: Sequence[str] = (),
    **metric_exprs: str,
) -> dict:
    """Write `rows` as Parquet to a new directory and return the SQL aggregate metrics observed in the same pass."""
    observation = Observation()
    if metric_exprs:
        rows = rows.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()),
        )
    rows.write.partitionBy(*partitioned_by).options(**_WRITE_OPTIONS).parquet(folder)
    return observation.get if metric_exprs else {}


def materialize_with_metrics(
    rows: DataFrame, purpose: str, parent: str | None = None, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` as Parquet to truncate lineage. Return a scan of the result and the observed metrics."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose, parent)
    metrics = write_with_metrics(rows, folder, **metric_exprs)
    return spark.read.schema(rows.schema).parquet(folder), metrics


def materialize(rows: DataFrame, purpose: str, parent: str | None = None) -> DataFrame:
    return materialize_with_metrics(rows, purpose, parent)[0]


def materialize_with_count(
    rows: DataFrame, purpose: str, parent: str | None = None
) -> CountedFrame:
    materialized_df, metrics = materialize_with_metrics(
        rows, purpose, parent, count="count(1)"
    )
    return CountedFrame(materialized_df, metrics["count"])
