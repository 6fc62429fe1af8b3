"""File ingestion jobs: folder scanning, quarantine, ingestion logging and feed completeness checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse import filesystem
from quayhouse.functions import file_names
from quayhouse.jobs.common import build_from_inbox, merge_inbox_into_stored
from quayhouse.model import layout, tables
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import add_lookup_columns, union_all
from quayhouse.plans import intake
from quayhouse.scratch import materialize, new_scratch_path
from quayhouse.sources.documents import classify_files
from quayhouse.sources.folders import FolderInbox
from quayhouse.sources.inbox import Selection, day_files, open_inbox
from quayhouse.sources.xml_reader import NormalizedPath
from quayhouse.warehouse import views
from quayhouse.warehouse.store import open_tables


def scan_xml_folders(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20250707",
    last_day: str = "20250812",
) -> DataFrame:
    """Write the inbox to daily folders of XML files and scan a date range into a staging table.

    Returns one row per invoice or shipment file with its size, including empty and malformed files. Valid documents
    also have a business key, company code and sub-shipment count.
    """
    folder_inbox = FolderInbox(
        spark, filesystem.qualify(spark, new_scratch_path(spark, "inbox"))
    )
    folder_inbox.write(open_inbox(spark, data_dir).files())
    layouts = {
        "context": layout.context(NormalizedPath("Company/Code")),
        "subs": layout.subs(),
    }
    parsed = classify_files(
        day_files(folder_inbox.files(Selection(first_day, last_day))), layouts
    )
    return materialize(parsed, "staging").selectExpr(
        *LOAD_ORDER,
        "family",
        "size_bytes",
        "reason IS NULL AS is_document",
        "business_key",
        "if(reason IS NULL, context.`Company/Code`, NULL) AS company_code",
        "if(reason IS NULL, size(subs), NULL) AS sub_count",
    )


def quarantine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every file that cannot be loaded, along with its content, so a bad file never fails the run.

    Returns one row per quarantined file with the first matching reason: stray_name, not_day_folder, too_large,
    empty, malformed, wrong_root or no_number.
    """
    snapshot = build_from_inbox(spark, data_dir, intake.QUARANTINED_FILES)
    return snapshot.read(tables.QUARANTINED_FILES).select(
        *LOAD_ORDER, "family", "reason"
    )


def log_ingested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each document's file name to the ingestion log once, with the date and time parsed from the name.

    A name without a date falls back to the date of its earliest folder. Returns the full log and flags new entries.
    """
    return views.file_log(merge_inbox_into_stored(spark, data_dir, intake.FILE_LOG))


def _parse_folder_date(folder_col: str) -> str:
    return f"CAST(regexp_replace({folder_col}, '(....)(..)(..)', '$1-$2-$3') AS DATE)"


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feed for missing days and duplicate deliveries.

    Returns one row per day, including days without files, with counts of all files, late-arriving files, files
    already logged, and files resent with the same or changed content. Content is compared by SHA-256 to avoid
    shuffling the text. A file name occurs at most once per day, which bounds the window partition size.
    """
    daily_files = day_files(open_inbox(spark, data_dir).rows)
    deliveries = daily_files.selectExpr(
        *LOAD_ORDER, "coalesce(sha2(content, 256), '') AS digest"
    )
    with_prev_digest = deliveries.selectExpr(
        "*", "lag(digest) OVER (PARTITION BY file_name ORDER BY folder) AS earlier"
    )
    file_log = open_tables(spark, data_dir).read(tables.FILE_LOG)
    count_conditions = {
        "files": "file_name IS NOT NULL",
        "late_files": f"{file_names.named_date_key('file_name')} < CAST(folder AS INT)",
        "already_logged": "logged",
        "resent_same": "digest = earlier",
        "resent_changed": "digest != earlier",
    }
    bounds = daily_files.selectExpr(
        "min(folder) AS first_day", "max(folder) AS last_day"
    )
    date_spine = bounds.selectExpr(
        f"explode(sequence({_parse_folder_date('first_day')}, {_parse_folder_date('last_day')})) AS day"
    )
    flagged = add_lookup_columns(
        with_prev_digest, "file_name", file_log, "file_name", logged="true"
    )
    return (
        union_all(
            [flagged, date_spine.selectExpr("date_format(day, 'yyyyMMdd') AS folder")]
        )
        .groupBy("folder")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
