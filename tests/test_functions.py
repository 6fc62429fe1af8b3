import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayhouse.functions import dates, file_names, freight, values

FLAGS = ["TRUE", "y", "0", "False", "maybe", "", None]
FILE_NAMES = [
    "AR_1_CO_20250709100815.0365.xml",
    "AR_1_CO_20250709100815.5.xml",
    "AR_1_CO_20251399256161.xml",
    "CSL7_S1_BOG_20250709_1008.xml",
    "AR_odd.xml",
    "csl7_S1_BOG_20250709_1008.XML",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    """Yield a function that applies a SQL rule to input values, with and without ANSI mode."""
    original_ansi_mode = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)

    def apply_rule(rule, inputs):
        input_df = spark.range(1).select(
            F.posexplode(F.lit(list(inputs))).alias("number", "value")
        )
        return [
            row[1]
            for row in sorted(input_df.selectExpr("number", rule("value")).collect())
        ]

    yield apply_rule
    spark.conf.set("spark.sql.ansi.enabled", original_ansi_mode)


@pytest.mark.parametrize(
    ("rule", "inputs", "expected"),
    [
        (values.blank_to_null, ["a", "", None], ["a", None, None]),
        (values.clean, ["a\u00a0 \n b", "", None], ["a b", None, None]),
        (values.utf16_length, ["añb", "😀", ""], [3, 2, 0]),
        (
            values.integer,
            ["007", "-7", "7.0", "", "2147483647", "2147483648", "٧"],
            [7, None, None, None, 2**31 - 1, None, None],
        ),
        (values.integer_or_zero, ["7", "-7", None], [7, 0, 0]),
        (
            values.decimal,
            ["1.00005", "-1.00005", "+.5", "7."],
            [Decimal(n) for n in ("1.0001", "-1.0001", "0.5", "7")],
        ),
        (
            values.decimal,
            ["12,50", "1e3", ".", "", "99999999999999.99995", "9" * 60],
            [None] * 6,
        ),
        (
            values.decimal,
            ["0." + "3" * 60, "0" * 60 + "1"],
            [Decimal("0.3333"), Decimal(1)],
        ),
        (values.token_flag, FLAGS, [True, True, False, False, None, None, None]),
        (values.strict_flag, FLAGS, [True, None, None, False, None, None, None]),
        (values.true_flag, FLAGS, [True, False, False, False, False, None, None]),
        (values.present_flag, FLAGS, [True, False, False, False, False, False, None]),
        (values.affirmed_flag, FLAGS, [True, True, False, False, False, None, None]),
        (
            dates.date_key,
            ["2025-07-09T10:00", "2025-02-30", "soon", "25-07-09"],
            [20250709, 20250230, None, None],
        ),
        (
            dates.time_text,
            ["2025-07-09T10:08:15.0365-05:00", "2025-07-09", "aTbTc"],
            ["10:08:15.036", None, "bTc"],
        ),
        (
            dates.is_calendar_date,
            [20000229, 20401231, 20250229, 19991231, 20251301, 20250100],
            [True] * 2 + [False] * 4,
        ),
        (
            dates.calendar_date,
            [20240229, 20250431, -1, None],
            [datetime.date(2024, 2, 29), None, None, None],
        ),
        (
            file_names.is_day_folder,
            ["20250709", "19000229", "00000101", "2025079", "manual"],
            [True] + [False] * 4,
        ),
        (file_names.family, FILE_NAMES, ["AR", "AR", "AR", "CSL", "AR", None]),
        (
            file_names.named_date_key,
            FILE_NAMES,
            [20250709, 20250709, 20251399, 20250709, None, 20250709],
        ),
        (
            file_names.named_time,
            FILE_NAMES,
            [
                "10:08:15.036",
                "10:08:15.500",
                "25:61:61.000",
                "10:08:00.000",
                None,
                "10:08:00.000",
            ],
        ),
        (freight.port_country, ["cobog", "CO", "C"], ["CO", "CO", None]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rule(evaluate, rule, inputs, expected):
    assert evaluate(rule, inputs) == expected


def test_epoch_microseconds_ignores_session_time_zone(evaluate):
    # The second timestamp falls in a daylight saving gap, so it does not exist in the session time zone.
    timestamps = ["1969-12-31 23:59:59.999999", "2025-09-07 00:30:00"]
    microseconds = evaluate(
        lambda value: dates.epoch_microseconds(f"CAST({value} AS TIMESTAMP_NTZ)"),
        timestamps,
    )
    assert microseconds == [-1, 1_757_205_000_000_000]
