"""SQL expressions that parse trimmed XML element text into strings, numbers and booleans."""

# Accepted boolean tokens, matched case-insensitively.
TRUE_TOKENS = ("true", "1", "y", "yes")
FALSE_TOKENS = ("false", "0", "n", "no")

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def matches(value: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return rf"({value} RLIKE r'\A(?:{pattern})\z')"


def one_of(value: str, options) -> str:
    """Check whether the string exactly matches one of the literals in `options`."""
    return f"({value} IN ({', '.join(repr(option) for option in options)}))"


def blank_to_null(value: str) -> str:
    return f"if({value} = '', NULL, {value})"


def text_or_empty(value: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({value}, '')"


def clean(value: str) -> str:
    """Collapse each run of Unicode whitespace to a single space; null if blank."""
    return rf"regexp_replace({blank_to_null(value)}, r'(?U)\s+', ' ')"


def first_given(*values: str) -> str:
    """Return the first non-null value, e.g. a label with its code as the fallback."""
    return f"coalesce({', '.join(values)})"


def utf16_length(value: str) -> str:
    """Return the length in UTF-16 code units, the unit used for declared column lengths."""
    return f"CAST(octet_length(encode({value}, 'UTF-16BE')) DIV 2 AS INT)"


def integer(value: str) -> str:
    """Parse a digits-only string as a 32-bit integer; null for other formats or on overflow."""
    return f"CASE WHEN {matches(value, '[0-9]+')} THEN try_cast({value} AS INT) END"


def integer_or_zero(value: str) -> str:
    return f"coalesce({integer(value)}, 0)"


def decimal(value: str, precision: int = 18, scale: int = 4) -> str:
    """Parse plain decimal notation, rounding half away from zero; null for other formats or on overflow."""
    return f"CASE WHEN {matches(value, DECIMAL_PATTERN)} THEN try_cast({value} AS DECIMAL({precision},{scale})) END"


def _matches_any_token(value: str, *tokens: str) -> str:
    return matches(value, f"(?i){'|'.join(tokens)}")


def token_flag(value: str) -> str:
    """Parse any of `TRUE_TOKENS` or `FALSE_TOKENS` as a boolean; anything else is null."""
    return f"CASE WHEN {_matches_any_token(value, *TRUE_TOKENS)} THEN true WHEN {_matches_any_token(value, *FALSE_TOKENS)} THEN false END"


def strict_flag(value: str) -> str:
    """Parse only 'true' or 'false' as a boolean; anything else is null."""
    return f"CASE WHEN {_matches_any_token(value, 'true')} THEN true WHEN {_matches_any_token(value, 'false')} THEN false END"


def true_flag(value: str) -> str:
    """Check whether the string is 'true'; null if blank."""
    return _matches_any_token(blank_to_null(value), "true")


def present_flag(value: str) -> str:
    """Check whether the string is 'true'; null for a missing element, false for an empty one."""
    return _matches_any_token(value, "true")


def affirmed_flag(value: str) -> str:
    """Check whether the string is one of `TRUE_TOKENS`; null if blank."""
    return _matches_any_token(blank_to_null(value), *TRUE_TOKENS)
