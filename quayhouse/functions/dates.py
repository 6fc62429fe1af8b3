"""SQL expressions for date keys (yyyymmdd) and time strings, independent of time zone and locale."""

import datetime

CALENDAR_START = datetime.date(2000, 1, 1)
CALENDAR_END = datetime.date(2040, 12, 31)

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def date_key(value: str) -> str:
    """Convert a leading yyyy-mm-dd to an integer date key without validating the date."""
    return f"CASE WHEN {value} RLIKE '^{DATE_PATTERN}' THEN CAST(replace(substr({value}, 1, 10), '-') AS INT) END"


def time_text(value: str) -> str:
    """Extract up to 12 characters after the first T. Time zone suffixes are not parsed."""
    return f"CASE WHEN contains({value}, 'T') THEN substr({value}, instr({value}, 'T') + 1, 12) END"


def effective_timestamp(date_time: str, value: str) -> str:
    """Return an event's DateTime, falling back to its free-text Value if that starts with a timestamp."""
    return f"coalesce({date_time}, CASE WHEN {value} RLIKE '^{DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}' THEN {value} END)"


def year_of(key: str) -> str:
    return f"CAST({key} DIV 10000 AS INT)"


def month_of(key: str) -> str:
    return f"CAST({key} DIV 100 % 100 AS INT)"


def quarter_of(key: str) -> str:
    return f"CAST(({key} DIV 100 % 100 + 2) DIV 3 AS INT)"


def is_valid_date_key(key: str) -> str:
    """Check whether a date key is a valid date; false for null."""
    year, month = year_of(key), month_of(key)
    days_in_month = (
        f"CASE WHEN {month} = 2 THEN if({year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0), 29, 28)"
        f" WHEN {month} IN (4, 6, 9, 11) THEN 30 WHEN {month} >= 1 AND {month} <= 12 THEN 31 END"
    )
    return f"coalesce({key} >= 10101 AND {key} % 100 >= 1 AND {key} % 100 <= {days_in_month}, false)"


def is_calendar_date(key: str) -> str:
    """Check whether a date key is a valid date within the warehouse calendar range; false for null."""
    return f"({key} >= {CALENDAR_START:%Y%m%d} AND {key} <= {CALENDAR_END:%Y%m%d} AND {is_valid_date_key(key)})"


def calendar_date(key: str) -> str:
    """Convert a date key to a date, or null if it is not in the calendar. Avoids a join to the calendar table."""
    return f"CASE WHEN {is_calendar_date(key)} THEN make_date({year_of(key)}, {month_of(key)}, {key} % 100) END"


def days_between(start_key: str, end_key: str) -> str:
    """Return the number of days between two date keys, or null if either is not in the calendar."""
    return f"datediff({calendar_date(end_key)}, {calendar_date(start_key)})"


def epoch_microseconds(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to microseconds since the Unix epoch."""
    since_epoch = (
        f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND)"
    )
    return f"CAST(CAST({since_epoch} AS DECIMAL(20,6)) * 1000000 AS BIGINT)"
