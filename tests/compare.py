"""Compare actual and expected rows, ignoring row order."""

from collections import Counter

from tests.brute_force.terms import NEW_KEY


def _normalize_row(row):
    return tuple(
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )


def _mask_new_keys(actual, expected):
    """Assert that new surrogate keys are unique and greater than the existing keys, then replace them with NEW_KEY."""
    for column in {row.index(NEW_KEY) for row in expected if NEW_KEY in row}:
        existing_keys = {row[column] for row in expected} - {NEW_KEY}
        new_keys = [row[column] for row in actual if row[column] not in existing_keys]
        assert len(set(new_keys)) == len(new_keys) and min(new_keys) > max(
            existing_keys, default=0
        )
        actual = [
            (
                row
                if row[column] in existing_keys
                else (*row[:column], NEW_KEY, *row[column + 1 :])
            )
            for row in actual
        ]
    return actual


def assert_rows_equal(actual, expected):
    """Assert that `actual` (a DataFrame or an iterable of rows) equals `expected`, ignoring row order.

    Doubles are compared to nine significant digits; all other values must match exactly.
    """
    actual = [
        tuple(row)
        for row in (actual.collect() if hasattr(actual, "collect") else actual)
    ]
    expected = [tuple(row) for row in expected]
    actual_counts = Counter(map(_normalize_row, _mask_new_keys(actual, expected)))
    expected_counts = Counter(map(_normalize_row, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
