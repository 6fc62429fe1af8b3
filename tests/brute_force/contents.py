import re
from collections import Counter, defaultdict

from tests.brute_force.terms import (
    calendar,
    clean,
    day,
    group_by,
    is_number,
    number,
    text,
)

LENGTH_LIMITS = {
    "OrganizationAddress/OrganizationCode": 50,
    "OrganizationAddress/CompanyName": 200,
    "OrganizationAddress/Address1": 200,
    "SubShipment/WayBillNumber": 100,
    "ChargeLine/Description": 500,
    "ChargeLine/SellInvoiceType": 10,
    "PackingLine/GoodsDescription": 1000,
    "MessageNumberCollection/MessageNumber": 200,
}


def _get_attributes(element):
    return [(name.split("}")[-1], value) for name, value in element.items()]


def check_required_values(data):
    dimension_tags = "Company Branch Country Port PortOfLoading PortOfDischarge LocalCurrency RecipientRole".split()
    rules = dict.fromkeys(dimension_tags, ("dimension_code", "Code")) | {
        "MessageNumber": ("message_value", "."),
        "RegistrationNumber": ("registration_value", "Value"),
        "OrganizationAddress": ("organization_code", "OrganizationCode"),
    }
    counts = Counter()
    for file in data.day_files:
        if file.has_root:
            counts[(*file.place, "invoice_number")] = file.reason is not None
            counts.update(
                (*file.place, rules[e.tag][0])
                for e in file.all(*rules)
                if not text(e, rules[e.tag][1])
            )
    return [(*key, int(count)) for key, count in counts.items() if count]


def check_text_lengths(data):
    violations = defaultdict(list)
    for doc in data.documents():
        for element, parent in doc.parents.items():
            field = f"{parent.tag}/{element.tag}"
            if field in LENGTH_LIMITS:
                value = (clean if parent.tag == "OrganizationAddress" else text)(
                    element
                ) or ""
                if (length := len(value.encode("utf-16-le")) // 2) > LENGTH_LIMITS[
                    field
                ]:
                    violations[(*doc.place, field, LENGTH_LIMITS[field])].append(length)
    return [(*key, len(lengths), max(lengths)) for key, lengths in violations.items()]


def check_unreadable_values(data):
    amount_tags = "LocalTotal OSTotal OutstandingAmount CostLocalAmount SellLocalAmount PostingAmount TotalWeight".split()
    date_tags = "TransactionDate PostDate DueDate EstimatedDate ActualDate EstimatedArrival ActualArrival".split()

    def get_parse_error(tag, value):
        if tag in amount_tags:
            return (
                "not_number"
                if not is_number(value)
                else "too_large" if number(value) is None else None
            )
        return (
            "not_date"
            if day(value) is None
            else None if calendar(day(value)) else "not_in_calendar"
        )

    counts = Counter(
        (*doc.place, e.tag, text(e))
        for doc in data.documents()
        for e in doc.all(*amount_tags, *date_tags)
        if text(e)
    )
    return [
        (*key, get_parse_error(*key[2:]), count)
        for key, count in counts.items()
        if get_parse_error(*key[2:])
    ]


def shred_elements(data):
    rows = []
    for doc in data.documents():
        element_ids = {
            element: index for index, element in enumerate(doc.root.iter(), 1)
        }
        for e, element_id in element_ids.items():
            attributes = (
                ";".join(
                    sorted(f"{name}={value}" for name, value in _get_attributes(e))
                )
                or None
            )
            tree_position = (
                element_id,
                element_ids.get(doc.parents.get(e)),
                doc.path(e).count("/") + 1,
                doc.path(e),
            )
            rows.append(
                (
                    *doc.place,
                    *tree_position,
                    len(e),
                    None if len(e) else text(e),
                    attributes,
                )
            )
    return rows


def _group_by_path(files):
    return group_by(
        ((f, e) for f in files for e in f.root.iter()),
        lambda pair: (pair[0].family, pair[0].path(pair[1])),
    )


def element_census(data):
    date_pattern = r"\d{4}-\d{2}-\d{2}"
    type_patterns = [
        "",
        "true|false",
        date_pattern + r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?",
        date_pattern,
        r"[+-]?\d+",
        r"[+-]?\d+\.\d+",
        ".*",
    ]

    def infer_type_index(e):
        return (
            0
            if len(e)
            else next(
                n
                for n, pattern in enumerate(type_patterns, 1)
                if re.fullmatch(pattern, text(e) or "", re.A | re.S)
            )
        )

    rows = []
    for key, occurrences in _group_by_path(data.documents()).items():
        type_counts = Counter(infer_type_index(element) for _, element in occurrences)
        rows.append(
            (
                *key,
                len(occurrences),
                len({doc for doc, _ in occurrences}),
                *(type_counts[n] for n in range(8)),
            )
        )
    return rows


def schema_drift(data):
    files_by_path = defaultdict(set)
    for (family, path), occurrences in _group_by_path(data.documents()).items():
        for doc, element in occurrences:
            for suffix in ("", *(f"/@{name}" for name, _ in _get_attributes(element))):
                files_by_path[family, path + suffix].add(doc.place)
    return [
        (*key, *min(files), max(files)[0], len(files))
        for key, files in files_by_path.items()
        if min(files)[0] > "20250713"
    ]


def infer_document_schemas(data):
    occurrences_by_path = _group_by_path(file for file in data.files if file.has_root)
    rows = []
    child_counts = {
        key: [Counter(child.tag for child in element) for _, element in occurrences]
        for key, occurrences in occurrences_by_path.items()
    }
    for (family, path), occurrences in occurrences_by_path.items():
        parent, _, name = path.rpartition("/")
        sibling_counts = child_counts.get((family, parent), [Counter([name])])
        sibling_order = list(
            dict.fromkeys(name for tag_counts in sibling_counts for name in tag_counts)
        )
        max_child_occurs = max(
            (
                count
                for tag_counts in child_counts[family, path]
                for count in tag_counts.values()
            ),
            default=0,
        )
        attributes = ",".join(
            sorted(
                {
                    name
                    for _, element in occurrences
                    for name, _ in _get_attributes(element)
                }
            )
        )
        cardinality = int(all(tag_counts[name] for tag_counts in sibling_counts)), any(
            tag_counts[name] > 1 for tag_counts in sibling_counts
        )
        rows.append(
            (
                family,
                path,
                *cardinality,
                sibling_order.index(name) + 1,
                ("leaf", "all", "sequence")[min(max_child_occurs, 2)],
                attributes,
            )
        )
    return rows


def element_cardinality(data):
    values_by_path = {
        key: [text(e) for _, e in occurrences if text(e) and not len(e)]
        for key, occurrences in _group_by_path(data.documents()).items()
    }
    return [
        (*key, len(values), max(map(len, values)), len(set(values)))
        for key, values in values_by_path.items()
        if values
    ]
