import datetime
from collections import Counter

from tests.brute_force import dimensions, facts
from tests.brute_force.terms import (
    clean,
    day,
    deduplicate,
    group_by,
    parse_file_name_timestamp,
    number,
    date_from_key,
    text,
    token_flag,
)

STORED_TABLES = (
    "dim_organizations dim_registrations fact_invoices fact_shipments fact_sub_shipments"
    " fact_charge_lines fact_transport_legs fact_milestones file_log"
).split()


def days(first, last):
    start = date_from_key(int(first))
    return [
        start + datetime.timedelta(n)
        for n in range((date_from_key(int(last)) - start).days + 1)
    ]


def _classify_load_actions(data, first, last):
    existing_keys = {
        ("AR", natural_key) for natural_key in data.names["invoice_key"].values()
    }
    existing_keys |= {
        ("CSL", natural_key) for natural_key in data.names["shipment_key"].values()
    }
    for file in data.day_files:
        if first <= file.folder <= last:
            yield file, (
                "quarantined"
                if file.reason
                else "updated" if (file.family, file.key) in existing_keys else "added"
            )
            if not file.reason:
                existing_keys |= {(file.family, file.key), ("CSL", file.ref)}


def amount(d):
    return number(
        d.value("LocalTotal") if d.is_invoice else text(d.shipment, "TotalWeight")
    )


def init_warehouse(data):
    counts = Counter(f"dim_{row.dim_name}" for row in data.dim_codes)
    counts.update(
        {"dim_date": 14976}
        | {table: len(getattr(data, table)) for table in STORED_TABLES}
    )
    return list((+counts).items())


def load_day(data):
    return [
        (file.name, file.family, file.key, action)
        for file, action in _classify_load_actions(data, "20250731", "20250731")
    ]


def load_range(data):
    counts = Counter(
        (file.folder, file.family, action)
        for file, action in _classify_load_actions(data, "20250707", "20250812")
    )
    rows = []
    for date in days("20250707", "20250812"):
        for doc_source in ("AR", "CSL"):
            action_counts = [
                counts[f"{date:%Y%m%d}", doc_source, action]
                for action in ("quarantined", "added", "updated")
            ]
            rows.append(
                (f"{date:%Y%m%d}", doc_source, sum(action_counts), *action_counts)
            )
    return rows


def load_with_file_limit(data):
    file_groups = group_by(data.day_files, lambda file: file.folder).values()
    return [
        (*file.place, file.family, position, file.key)
        for files in file_groups
        for position, file in enumerate(files[:8], 1)
    ]


def bulk_load_invoices(data):
    files = [
        file for file in data.files if file.is_invoice and file.has_root and file.number
    ]
    country_by_company = {
        company: min(
            filter(
                None,
                (clean(file.context, "Company/Country/Code") for file in company_files),
            ),
            default=None,
        )
        for company, company_files in group_by(
            files, lambda file: clean(file.context, "Company/Code")
        ).items()
        if company
    }
    country_by_company |= {
        r.code: code
        for r in data.dim_codes
        if r.dim_name == "company" and (code := data.code(r.country_key))
    }
    seen_invoices = set(data.names["invoice_key"].values())
    rows = []
    for f in files:
        company = clean(f.context, "Company/Code")
        rows.append(
            (
                *f.place,
                f.number,
                "duplicate" if f.number in seen_invoices else "inserted",
                company,
                country_by_company.get(company),
            )
            + (
                clean(f.header("LocalCurrency"), "Code"),
                clean(f.header("ARAccountGroup"), "Code"),
                f.value("Ledger"),
            )
            + (
                day(f.value("PostDate")),
                day(text(f.context, "TriggerDate")),
                number(f.value("LocalExVATAmount")),
            )
            + (number(f.value("LocalVATAmount")), token_flag(f.value("IsPrinted")))
        )
        seen_invoices.add(f.number)
    return rows


def resume_stopped_load(data):
    versions_by_key = group_by(data.documents(), lambda d: (d.family, d.key))
    return [
        (
            *key,
            len(versions),
            versions[0].folder,
            *versions[-1].place,
            amount(versions[-1]),
        )
        for key, versions in versions_by_key.items()
    ]


def log_ingested_files(data):
    rows = [
        (r.file_name, r.doc_source, r.file_date_key, r.file_time, False)
        for r in data.file_log
    ]
    for d in data.documents():
        date_key, time = parse_file_name_timestamp(d.name)
        rows.append(
            (d.name, d.family, int(d.folder) if time is None else date_key, time, True)
        )
    return deduplicate(rows, lambda row: row[0])


def reload_day(data):
    table_loaders = {
        "invoices": facts.load_invoices,
        "shipments": facts.merge_shipment_precedence,
        "sub_shipments": facts.merge_sub_shipments,
        "shipment_legs": facts.merge_shipment_legs,
        "additional_references": facts.merge_additional_references,
        "file_log": log_ingested_files,
    }
    before = data.only(lambda file: False)
    after = data.only(lambda file: file.folder == "20250731")
    return [
        (table, len(loader(before)), len(loader(after)), len(loader(after)))
        for table, loader in table_loaders.items()
    ]


def load_change_summary(data):
    comparison_specs = {
        "invoices": (facts.load_invoices, 1, 4),
        "shipments": (facts.merge_shipment_precedence, 1, 3),
        "organizations": (dimensions.merge_organizations, 1, 1),
        "registrations": (dimensions.merge_registration_numbers, 3, 3),
        "file_log": (log_ingested_files, 1, 1),
    }
    summary = []
    for table, (loader, key_end, values_start) in comparison_specs.items():
        before = {
            row[:key_end]: row[values_start:]
            for row in loader(data.only(lambda file: False))
        }
        match_counts = Counter(
            (
                before[row[:key_end]] == row[values_start:]
                if row[:key_end] in before
                else None
            )
            for row in loader(data)
        )
        summary.append(
            (table, match_counts[None], match_counts[False], match_counts[True])
        )
    return summary


def scan_xml_folders(data):
    return [
        (*f.place, f.family, len((f.content or "").encode()), not f.reason)
        + (
            (None, None, None)
            if f.reason
            else (f.key, clean(f.context, "Company/Code"), len(f.subs))
        )
        for f in data.day_files
        if "20250707" <= f.folder <= "20250812"
    ]


def quarantine_files(data):
    return [
        (*file.place, file.family, file.reason) for file in data.files if file.reason
    ]


def load_calendar(data):
    invoice_counts = Counter(
        str(row.transaction_date_key) for row in data.fact_invoices
    )
    return [
        (
            int(f"{d:%Y%m%d}"),
            d,
            d.year,
            (d.month + 2) // 3,
            d.month,
            d.day,
            d.isoweekday(),
            f"{d:%B}",
            f"{d:%A}",
        )
        + (invoice_counts[f"{d:%Y%m%d}"],)
        for d in days("20000101", "20401231")
    ]


def export_query_tsv(data):
    org_names = {row.org_key: row.company_name for row in data.dim_organizations}
    rows = [
        (
            r.invoice_number,
            data.org(r.org_key),
            org_names.get(r.org_key),
            data.code(r.local_currency_key),
        )
        + (r.transaction_date_key, r.local_total, r.is_cancelled)
        for r in data.fact_invoices
    ]
    return [
        (row[0], "\t".join("" if value is None else str(value) for value in row))
        for row in rows
    ]


def feed_completeness(data):
    files = data.day_files
    logged_names = {row.file_name for row in data.file_log}
    content_by_name = {}
    counts = Counter()
    for file in files:
        file_date_key = parse_file_name_timestamp(file.name)[0]
        counts[file.folder, "files"] += 1
        counts[
            file.folder, "late"
        ] += file_date_key is not None and file_date_key < int(file.folder)
        counts[file.folder, "logged"] += file.name in logged_names
        if file.name in content_by_name:
            counts[
                file.folder,
                "same" if content_by_name[file.name] == file.content else "changed",
            ] += 1
        content_by_name[file.name] = file.content
    folders = (
        [f"{date:%Y%m%d}" for date in days(files[0].folder, files[-1].folder)]
        if files
        else []
    )
    return [
        (
            folder,
            *(
                counts[folder, metric]
                for metric in ("files", "late", "logged", "same", "changed")
            ),
        )
        for folder in folders
    ]
