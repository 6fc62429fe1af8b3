"""Document parsing, table access and value conversion for the brute-force reference implementation."""

import datetime
import decimal
import re
from collections import defaultdict
from functools import cache, cached_property
from types import SimpleNamespace
from xml.etree import ElementTree

import pyarrow.parquet as pq

ROOT_TAGS = {"AR": "UniversalTransaction", "CSL": "UniversalShipment"}

# Placeholder for a new surrogate key: matches any unique value greater than the existing keys.
NEW_KEY = "new key"


def find(element, path):
    return None if element is None else element.find(path)


def text(element, path="."):
    node = find(element, path)
    return None if node is None else (node.text or "").strip() or None


def squeeze(value):
    return value and " ".join(value.split())


def clean(element, path="."):
    return squeeze(text(element, path))


def children(element, tag):
    return [] if element is None else element.findall(tag)


def members(element, tag):
    return children(find(element, f"{tag}Collection"), tag)


def day(value):
    match = re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", value or "")
    return match and int("".join(match.groups()))


def parse_time(value):
    return value.split("T", 1)[1][:12] if value and "T" in value else None


def parse_date_and_time(value):
    return day(value), parse_time(value)


def date_from_key(key):
    try:
        return datetime.date(key // 10000, key // 100 % 100, key % 100)
    except (TypeError, ValueError):
        return None


def calendar(key):
    return (
        date_from_key(key) if key is not None and 20000101 <= key <= 20401231 else None
    )


def is_number(value):
    return (
        bool(re.fullmatch(r"[+-]?[0-9.]+", value or ""))
        and value.count(".") < 2
        and bool(re.search("[0-9]", value))
    )


def number(value, scale=4, precision=18):
    if not is_number(value):
        return None
    with decimal.localcontext(prec=len(value) + 20):
        rounded = decimal.Decimal(value).quantize(
            decimal.Decimal(1).scaleb(-scale), decimal.ROUND_HALF_UP
        )
        return rounded if abs(rounded) < 10 ** (precision - scale) else None


def whole(value):
    return (
        int(value)
        if re.fullmatch("[0-9]+", value or "") and int(value) < 2**31
        else None
    )


def token_flag(value):
    flag_by_token = dict.fromkeys(["true", "1", "y", "yes"], True) | dict.fromkeys(
        ["false", "0", "n", "no"], False
    )
    return flag_by_token.get((value or "").lower())


def strict_flag(value):
    return {"true": True, "false": False}.get((value or "").lower())


def true_flag(value):
    return value and value.lower() == "true"


def read_present_flag(element, path):
    return None if find(element, path) is None else bool(true_flag(text(element, path)))


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def deduplicate(items, key):
    return [group[0] for group in group_by(items, key).values()]


def parse_file_name_timestamp(file_name):
    if match := re.fullmatch(
        r"AR_.*_(\d{8})(\d\d)(\d\d)(\d\d)(?:\.(\d+))?\.xml", file_name, re.ASCII
    ):
        return (
            int(match[1]),
            f"{match[2]}:{match[3]}:{match[4]}.{(match[5] or '')[:3]:0<3}",
        )
    if match := re.fullmatch(
        r"CSL[^_]*_.*_(\d{8})_(\d\d)(\d\d)\.xml", file_name, re.ASCII
    ):
        return int(match[1]), f"{match[2]}:{match[3]}:00.000"
    return None, None


class _NoDoctypeBuilder(ElementTree.TreeBuilder):
    def doctype(self, *declaration):
        raise ElementTree.ParseError("DOCTYPE")


def parse_document(content):
    try:
        root = ElementTree.fromstring(
            (content or "").removeprefix("\ufeff"),
            ElementTree.XMLParser(target=_NoDoctypeBuilder()),
        )
    except ElementTree.ParseError:
        return None
    for element in root.iter():
        element.tag = element.tag.split("}")[-1]
    return root


class InboxFile:
    def __init__(self, file_name, folder, landed_at, content):
        self.name = file_name
        self.folder = folder
        self.landed_at = landed_at
        self.content = content
        self.place = folder, file_name
        self.family = (
            file_name.endswith(".xml")
            and {"AR_": "AR", "CSL": "CSL"}.get(file_name[:3])
            or None
        )
        self.in_day_folder = bool(
            re.fullmatch("[0-9]{8}", folder) and date_from_key(int(folder))
        )
        self.root = parse_document(content)
        self.has_root = self.root is not None and self.root.tag == ROOT_TAGS.get(
            self.family
        )
        self.is_invoice = self.family == "AR"
        self.key = None
        if self.has_root:
            self.context = find(
                find(self.root, "TransactionInfo" if self.is_invoice else "Shipment"),
                "DataContext",
            )
            self.shipment = (
                self.first("Shipment")
                if self.is_invoice
                else find(self.root, "Shipment")
            )
            self.subs = members(self.shipment, "SubShipment")
            sources = {
                text(s, "Type"): text(s, "Key")
                for s in members(find(self.shipment, "DataContext"), "DataSource")
            }
            self.job = sources.get("ForwardingShipment")
            self.consol = sources.get("ForwardingConsol")
            self.ref = self.job if self.is_invoice else self.job or file_name
            self.number = text(self.header("Number")) if self.is_invoice else None
        if self.reason is None:
            self.key = self.number if self.is_invoice else self.ref

    @property
    def reason(self):
        if self.family is None:
            return "stray_name"
        if not self.in_day_folder:
            return "not_day_folder"
        if not (self.content or "").strip():
            return "empty"
        if self.root is None:
            return "malformed"
        if not self.has_root:
            return "wrong_root"
        return "no_number" if self.is_invoice and self.number is None else None

    def all(self, *tags):
        return [element for element in self.root.iter() if element.tag in tags]

    def first(self, tag):
        return next(self.root.iter(tag), None)

    def header(self, tag):
        element = find(find(self.root, "TransactionInfo"), tag)
        return self.first(tag) if element is None else element

    def value(self, tag):
        return text(self.header(tag))

    @cached_property
    def parents(self):
        return {child: parent for parent in self.root.iter() for child in parent}

    def path(self, element):
        return (
            f"{self.path(self.parents[element])}/{element.tag}"
            if element in self.parents
            else element.tag
        )

    def outside(self, element, *tags):
        return not set(self.path(element).split("/")[:-1]) & set(tags)

    def collected(self, tag):
        return [
            element
            for element in self.all(tag)
            if self.parents[element].tag == f"{tag}Collection"
        ]


class DataFolder:
    """Reader for a data folder that exposes its inbox files in load order and its tables as attributes."""

    def __init__(self, location):
        self.location = str(location)

    def __getattr__(self, table):
        if table.startswith("_"):
            raise AttributeError(table)
        rows = pq.read_table(f"{self.location}/{table}.parquet").to_pylist()
        setattr(
            self,
            table,
            [
                SimpleNamespace(**row)
                for row in sorted(rows, key=lambda row: next(iter(row.values())))
            ],
        )
        return getattr(self, table)

    @cached_property
    def files(self):
        return sorted(
            (InboxFile(**vars(row)) for row in self.inbox_files),
            key=lambda file: file.place,
        )

    def only(self, predicate):
        """Return a DataFolder with the same tables and only the files that match `predicate`."""
        filtered = DataFolder(self.location)
        filtered.files = list(filter(predicate, self.files))
        return filtered

    @property
    def day_files(self):
        return [file for file in self.files if file.family and file.in_day_folder]

    def documents(self, family=None):
        return [
            file
            for file in self.files
            if file.reason is None and family in (None, file.family)
        ]

    def last(self, family=None, offers=lambda doc: True):
        """Return the latest document per business key among those that match the `offers` predicate."""
        return list(
            {
                (doc.family, doc.key): doc
                for doc in self.documents(family)
                if offers(doc)
            }.values()
        )

    @cached_property
    def code(self):
        return {row.code_key: row.code for row in self.dim_codes}.get

    @cached_property
    def org(self):
        return {row.org_key: row.org_code for row in self.dim_organizations}.get

    @cached_property
    def names(self):
        return {
            "invoice_key": {
                row.invoice_key: row.invoice_number for row in self.fact_invoices
            },
            "shipment_key": {
                row.shipment_key: row.shipment_ref for row in self.fact_shipments
            },
            "sub_shipment_key": {
                row.sub_shipment_key: row.sub_shipment_key
                for row in self.fact_sub_shipments
            },
        }

    @cache
    def under(self, table, parent_col):
        """Group stored child rows by their parent's identifier in `names`, preserving key order.

        Only include rows where `parent_col` is the sole non-null parent key and references an existing parent.
        """
        rows = [
            row
            for row in getattr(self, table)
            if [key for key in self.names if getattr(row, key) is not None]
            == [parent_col]
            and getattr(row, parent_col) in self.names[parent_col]
        ]
        return dict(
            group_by(rows, lambda row: self.names[parent_col][getattr(row, parent_col)])
        )

    @cached_property
    def stored_subs(self):
        refs = self.names["shipment_key"]
        return dict(
            group_by(
                (s for s in self.fact_sub_shipments if s.shipment_key in refs),
                lambda s: refs[s.shipment_key],
            )
        )
