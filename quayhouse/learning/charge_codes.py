"""Predict charge codes from free-text descriptions to fill in missing codes and flag miscoded lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions.dates import is_calendar_date
from quayhouse.model import tables
from quayhouse.operators.joins import join_group_aggregate, join_skewed, union_all
from quayhouse.operators.picking import first_per_group
from quayhouse.scratch import materialize_with_metrics
from quayhouse.warehouse.store import open_tables

_WORDS = (
    r"explode(array_distinct(regexp_extract_all(wording, r'[\p{L}\p{N}]+', 0))) AS word"
)


def _compute_word_votes(training: DataFrame) -> DataFrame:
    """Return one row per word with its most frequent code and a vote weight based on the word's class purity."""
    pair_counts = (
        training.selectExpr("code", "lines", _WORDS)
        .groupBy("word", "code")
        .agg(F.expr("sum(lines) AS lines"))
    )
    return (
        pair_counts.groupBy("word")
        .agg(
            F.expr("min_by(code, struct(-lines, code)) AS code"),
            F.expr("max(lines) / (sum(lines) + 1) AS purity"),
        )
        .selectExpr("word", "code", "CAST(1e6 * pow(purity, 3) AS BIGINT) AS weight")
    )


def suggest_charge_codes(
    spark: SparkSession, data_dir: str, cut_off: int = 20250101
) -> DataFrame:
    """Train on coded lines billed before `cut_off` and suggest a code for every other line that has a description.

    A description seen in training gets its most frequent code. An unseen one is classified by a weighted vote of its
    words, falling back to the most frequent code overall if no word is known. Scoring runs on distinct normalized
    descriptions. Returns each scored line with its actual and suggested code.
    """
    lines = (
        open_tables(spark, data_dir)
        .read(tables.CHARGE_LINES)
        .where(r"description RLIKE r'(?U)\S'")
        .selectExpr(
            "charge_line_key",
            "charge_code",
            r"lower(upper(trim(regexp_replace(description, r'(?U)\s+', ' ')))) AS wording",
            rf"""CASE WHEN charge_code RLIKE r'(?U)\S' AND sell_date_key < {cut_off}
                      AND {is_calendar_date('sell_date_key')} THEN charge_code END AS code""",
        )
    )
    counts = lines.groupBy("wording", "code").agg(F.expr("count(1) AS lines"))
    counts, metrics = materialize_with_metrics(
        counts, "wordings", wordings="count(1)", lines="coalesce(sum(lines), 0)"
    )
    training = counts.where("code IS NOT NULL")
    to_score = counts.where("code IS NULL").selectExpr("wording", "lines AS uses")
    most_frequent = (
        training.groupBy("code")
        .agg(F.expr("sum(lines) AS lines"))
        .orderBy(F.desc("lines"), "code")
        .first()
    )
    vote_totals = (
        join_group_aggregate(
            to_score.selectExpr("wording", _WORDS),
            _compute_word_votes(training),
            ["word"],
        )
        .groupBy("wording", "code")
        .agg(F.expr("sum(weight) AS support"))
    )
    fallback_code = F.lit(most_frequent and most_frequent.code).cast("string")
    candidates = union_all(
        [
            training.selectExpr("wording", "code", "lines AS support", "1 AS tier"),
            vote_totals.selectExpr("*", "2 AS tier"),
            to_score.select(
                "wording", fallback_code.alias("code"), F.lit(3).alias("tier")
            ),
        ]
    )
    top_candidates = first_per_group(
        candidates, ["wording"], ["tier", "support DESC", "code"]
    )
    predictions = to_score.join(
        top_candidates.selectExpr("wording", "code AS suggested_code"), "wording"
    )
    scored_lines = join_skewed(
        lines.where("code IS NULL"),
        predictions,
        "wording",
        metrics["wordings"],
        metrics["lines"],
    )
    return scored_lines.select("charge_line_key", "charge_code", "suggested_code")
