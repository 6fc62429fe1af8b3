"""SQL expressions for freight document conventions: polymorphic nodes, jobs, legs, ports and weights."""

from quayhouse.functions.dates import date_key, effective_timestamp, time_text
from quayhouse.functions.values import clean, integer, integer_or_zero

SHIPMENT_JOB = "ForwardingShipment"
CONSOL_JOB = "ForwardingConsol"

KILOGRAMS_PER_UNIT = {"KG": "1", "LB": "0.45359237", "T": "1000"}

LEG_TIMES = (
    "ActualArrival",
    "ActualDeparture",
    "EstimatedArrival",
    "EstimatedDeparture",
    "ScheduledArrival",
    "ScheduledDeparture",
)


def type_code(own_text: str, code: str, description: str) -> str:
    """Extract the code from a Type node, which holds either Code and Description elements or plain text."""
    return f"if({code} IS NULL AND {description} IS NULL, {own_text}, {code})"


def job_code(job_type: str, number: str) -> str:
    """Build a tab-delimited key from job type and number; null if either is blank. Cleaned values have no tabs."""
    return rf"concat({clean(job_type)}, '\t', {clean(number)})"


def job_number(job_type: str, number: str) -> str:
    """Return the job number, or null if the job type is null."""
    return f"if({job_type} IS NULL, NULL, {number})"


def port_country(port_code: str) -> str:
    """Extract the country code from the first two characters of a port code."""
    return (
        f"CASE WHEN length({port_code}) >= 2 THEN upper(substr({port_code}, 1, 2)) END"
    )


def leg_identity(leg: str) -> str:
    """Build a transport leg's deduplication key, normalized to ignore formatting differences such as case."""
    key_parts = [
        integer_or_zero(f"{leg}.LegOrder"),
        f"upper({leg}.`PortOfLoading/Code`)",
        f"upper({leg}.`PortOfDischarge/Code`)",
        f"lower({leg}.TransportMode)",
        f"coalesce({leg}.VesselLloydsIMO, upper({leg}.VesselName))",
        f"upper({leg}.VoyageFlightNo)",
        *(f"{leg}.{name}" for name in LEG_TIMES),
    ]
    return f"struct({', '.join(key_parts)})"


def event_date_identity(date: str) -> str:
    """Build an event date's deduplication key: type, date and time."""
    code = type_code(
        f"{date}.Type", f"{date}.`Type/Code`", f"{date}.`Type/Description`"
    )
    timestamp = effective_timestamp(f"{date}.DateTime", f"{date}.Value")
    return f"struct({code}, {date_key(timestamp)}, {time_text(timestamp)})"


def container_identity(container: str) -> str:
    """Build the key used to deduplicate a container across the levels of a shipment."""
    return f"struct({container}.ContainerJobID, {container}.ContainerNumber, {integer(f'{container}.Link')})"


def charge_identity(line: str) -> str:
    """Build a charge line's natural key within its parent: display sequence and charge code."""
    return f"struct({integer_or_zero(f'{line}.DisplaySequence')}, {line}.`ChargeCode/Code`)"


def to_kilograms(weight: str, unit_code: str) -> str:
    """Convert a decimal weight to kilograms without losing precision; null for an unknown unit."""
    factor_cases = " ".join(
        f"WHEN '{unit}' THEN {factor}BD" for unit, factor in KILOGRAMS_PER_UNIT.items()
    )
    return f"({weight} * CASE {unit_code} {factor_cases} END)"
