"""SQL expressions that extract metadata from source file and folder names."""

from quayhouse.functions.dates import is_valid_date_key
from quayhouse.functions.values import matches

# File name prefix of each family: AR files are invoices, CSL files are shipments.
FAMILY_PREFIXES = {"AR": "AR_", "CSL": "CSL"}

# File names with an embedded creation timestamp. Groups: date, time and (invoices only) fractional seconds.
INVOICE_NAME_PATTERN = r"(?id)^AR_.*_(\d{8})(\d{6})(?:\.(\d+))?\.xml$"
SHIPMENT_NAME_PATTERN = r"(?id)^CSL[^_]*_.*_(\d{8})_(\d{4})\.xml$"


def family(file_name: str) -> str:
    """Return the file family (AR or CSL), or null for an unrecognized file name."""
    cases = (
        f"WHEN startswith({file_name}, '{prefix}') THEN '{name}'"
        for name, prefix in FAMILY_PREFIXES.items()
    )
    return (
        f"CASE WHEN NOT endswith({file_name}, '.xml') THEN NULL {' '.join(cases)} END"
    )


def is_day_folder(folder: str) -> str:
    """Check whether a folder name is a valid yyyymmdd date."""
    return f"({matches(folder, '[0-9]{8}')} AND {is_valid_date_key(f'try_cast({folder} AS INT)')})"


def _extract_group(file_name: str, pattern: str, group_index: int) -> str:
    return f"regexp_extract({file_name}, r'{pattern}', {group_index})"


def _case_by_pattern(file_name: str, invoice_expr: str, shipment_expr: str) -> str:
    return (
        f"CASE WHEN {file_name} RLIKE r'{INVOICE_NAME_PATTERN}' THEN {invoice_expr}"
        f" WHEN {file_name} RLIKE r'{SHIPMENT_NAME_PATTERN}' THEN {shipment_expr} END"
    )


def named_date_key(file_name: str) -> str:
    """Extract the date key from a file name without validating it; null if absent."""
    digits = _case_by_pattern(
        file_name,
        _extract_group(file_name, INVOICE_NAME_PATTERN, 1),
        _extract_group(file_name, SHIPMENT_NAME_PATTERN, 1),
    )
    return f"CAST({digits} AS INT)"


def named_time(file_name: str) -> str:
    """Extract the time from a file name as HH:MM:SS.fff without validating it; null if absent."""
    digits = _case_by_pattern(
        file_name,
        f"concat({_extract_group(file_name, INVOICE_NAME_PATTERN, 2)}, {_extract_group(file_name, INVOICE_NAME_PATTERN, 3)})",
        _extract_group(file_name, SHIPMENT_NAME_PATTERN, 2),
    )
    return f"regexp_replace(rpad({digits}, 9, '0'), '(..)(..)(..)(...)', '$1:$2:$3.$4')"
