"""Detect values that violate their column types: overlong strings, invalid numbers and invalid dates."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from quayhouse.functions import dates, values
from quayhouse.model.limits import AMOUNTS, TEXT_TYPES
from quayhouse.model.tables import LOAD_ORDER

_FAST_PATH_DATE_PATTERN = "20[0-3][0-9]-(0[1-9]|1[0-2])-(0[1-9]|1[0-9]|2[0-8]).*"

# A decimal overflows if it has too many integer digits, or if it is all nines and rounds up past the limit.
_VIOLATED_RULE_SQL = rf"""CASE
    WHEN max_allowed IS NOT NULL THEN if(length > max_allowed, 'too_long', NULL)
    WHEN declared_type = 'integer' THEN if({values.integer('raw_text')} IS NULL, 'not_integer', NULL)
    WHEN declared_type = 'date' AND date_key IS NULL THEN 'not_date'
    WHEN declared_type = 'date' THEN if({dates.is_calendar_date('date_key')}, NULL, 'not_in_calendar')
    WHEN NOT {values.matches('raw_text', values.DECIMAL_PATTERN)} THEN 'not_number'
    WHEN raw_text RLIKE format_string(
        r'^[+-]?0*+([0-9]{{%d}}|9{{%d}}\.9{{%d}}[5-9])', size - scale + 1, size - scale, scale) THEN 'too_large'
    END"""


def _fast_check_sql(declared_type: str, text_sql: str) -> str:
    """Build a cheap SQL predicate that accepts nearly all valid values of a type and no invalid ones."""
    base_type, *type_args = re.findall(r"\w+", declared_type)
    if base_type in ("text", "clean"):
        return f"octet_length({text_sql}) <= {type_args[0]}"
    if base_type == "decimal":
        max_digits = int(type_args[0]) - int(type_args[1]) - 1
        return (
            values.matches(text_sql, rf"-?[0-9]{{1,{max_digits}}}(\.[0-9]+)?")
            if max_digits > 0
            else "false"
        )
    return values.matches(
        text_sql, _FAST_PATH_DATE_PATTERN if base_type == "date" else "[0-9]{1,9}"
    )


def suspect_values_sql(declared_values: str, types: Iterable[str]) -> str:
    """Build SQL that filters an array of declared values to those that fail the fast check and need full validation."""
    cases = " ".join(
        f"WHEN '{declared_type}' THEN NOT {_fast_check_sql(declared_type, 'it.raw_text')}"
        for declared_type in sorted({"date", *types})
    )
    return f"filter({declared_values}, it -> CASE it.declared_type {cases} END)"


def find_type_violations(documents: DataFrame, declared_values: str) -> DataFrame:
    """Return one row per value that violates its `declared_type`, with its path as `field`, the `rule` and any lengths."""
    extract_type_arg = "try_cast(regexp_extract(declared_type, r'{}') AS INT)".format
    stored_text_sql = (
        f"if(startswith(declared_type, 'clean'), {values.clean('raw_text')}, raw_text)"
    )
    # As generator output, these columns are evaluated once instead of being inlined into every comparison in the rule.
    derived_columns = f"""inline(array(struct({dates.date_key('raw_text')} AS date_key,
        {extract_type_arg(r'decimal.(\d+)')} AS size, {extract_type_arg(r',(\d+)')} AS scale, {extract_type_arg(r'\((\d+)\)')} AS max_allowed,
        if(declared_type RLIKE '^(text|clean)', {values.utf16_length(stored_text_sql)}, NULL) AS length)))"""
    return (
        documents.selectExpr(*LOAD_ORDER, f"inline({declared_values})")
        .selectExpr("*", derived_columns)
        .selectExpr(
            "* EXCEPT (path, date_key, size, scale)",
            "path AS field",
            f"{_VIOLATED_RULE_SQL} AS rule",
        )
        .where("rule IS NOT NULL")
    )


def _find_part_violations(
    documents: DataFrame, part: str, field_sql: str, field_types: dict[str, str]
) -> DataFrame:
    """Find type violations in a monitored document part. Fields missing from `field_types` are treated as dates."""
    type_sql = f"CASE {field_sql} {' '.join(f'WHEN {name!r} THEN {declared_type!r}' for name, declared_type in field_types.items())} ELSE 'date' END"
    value_sql = f"struct(it._no AS element_no, {field_sql} AS path, {type_sql} AS declared_type, it._text AS raw_text)"
    return find_type_violations(
        documents,
        suspect_values_sql(
            f"transform({part}, it -> {value_sql})", field_types.values()
        ),
    )


def overlong_values(documents: DataFrame) -> DataFrame:
    """Return the monitored text values that exceed their length limits."""
    return _find_part_violations(
        documents, "long_texts", "concat(it.`../_name`, '/', it._name)", TEXT_TYPES
    )


def unreadable_values(documents: DataFrame) -> DataFrame:
    """Return the monitored amounts and dates that load as null or have no match in the calendar."""
    return _find_part_violations(
        documents, "typed_texts", "it._name", dict.fromkeys(AMOUNTS, "decimal(18,4)")
    )


# Check functions, keyed by the document part they read.
VIOLATION_FINDERS = {"long_texts": overlong_values, "typed_texts": unreadable_values}
