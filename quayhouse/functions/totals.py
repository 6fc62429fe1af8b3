"""SQL expressions for exact monetary sums and their ratios."""


def total(amount: str) -> str:
    """Sum amounts as a decimal; null if there are no non-null values."""
    return f"CAST(sum({amount}) AS DECIMAL(28,4))"


def total_or_zero(amount: str) -> str:
    return f"coalesce({total(amount)}, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles; null if `denominator` is null or zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
