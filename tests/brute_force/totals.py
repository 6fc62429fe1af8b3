"""Control totals computed from the source documents using only the element mappings, not the model's columns."""

import re

from tests.brute_force import terms
from tests.brute_force.facts import get_loaded_rows, event_date
from tests.brute_force.terms import (
    find,
    members,
    number,
    read_present_flag,
    text,
    token_flag,
    total,
    whole,
)

_READERS = {
    "text": lambda value: value,
    "clean": terms.squeeze,
    "integer": whole,
    "date": terms.day,
    "token flag": token_flag,
    "strict flag": terms.strict_flag,
    "true flag": terms.true_flag,
    "loose flag": lambda value: value and token_flag(value) is True,
}


def _read_typed_value(element, path, declared_type):
    base_type = declared_type.partition("(")[0]
    if base_type == "decimal":
        precision, scale = map(int, re.findall("[0-9]+", declared_type))
        return number(text(element, path), scale, precision)
    return (
        read_present_flag(element, path)
        if base_type == "present flag"
        else _READERS[base_type](text(element, path))
    )


def _read_field_value(table, field, declared_type, doc, element):
    match table, field.split("/"):
        case "invoices", ["DataContext", "DataSourceCollection", "DataSource", name]:
            return next(
                (
                    text(s, name)
                    for s in members(doc.context, "DataSource")
                    if text(s, "Type")
                ),
                None,
            )
        case _, ["DataContext", name]:
            return _read_typed_value(doc.context, name, declared_type)
        case "invoices", [name]:
            return _read_typed_value(doc.header(name), ".", declared_type)
        case "job_costing", _ if isinstance(element, list):
            return total(
                number(text(costing, field))
                for costing in element
                if declared_type.startswith("decimal")
            )
        case "sub_shipments", ["TransportMode"]:
            return text(element, "TransportMode/Description") or text(element, field)
        case "charge_lines", ["DisplaySequence"]:
            return whole(text(element, field)) or 0
        case "event_dates", ["Type", "Code"]:
            return event_date(element)[0]
        case "event_dates", ["DateTime"] if declared_type == "date":
            return event_date(element)[1]
        case "notes", ["@Content"]:
            return doc.parents[element].get("Content") or None
        case "message_numbers", ["MessageNumber", "@Type"]:
            return element.get("Type") or None
        case "message_numbers", ["MessageNumber"]:
            return text(element)
    return _read_typed_value(element, field, declared_type)


def control_totals(data):
    rows, totals = get_loaded_rows(data), []
    for mapping in {
        (m.target_table, m.field, m.declared_type)
        for m in data.element_mappings
        if m.target_table in rows
    }:
        values = [_read_field_value(*mapping, *row) for row in rows[mapping[0]]]
        non_null = [
            len(value) if isinstance(value, str) else value
            for value in values
            if value is not None
        ]
        totals.append((*mapping, len(values), len(non_null), total(non_null)))
    return totals
