import datetime
import math
import re
from collections import defaultdict
from decimal import Decimal

from tests.brute_force import dimensions, facts
from tests.brute_force.loads import amount
from tests.brute_force.terms import (
    calendar,
    clean,
    day,
    deduplicate,
    group_by,
    members,
    parse_file_name_timestamp,
    number,
    text,
    token_flag,
    total,
    true_flag,
    whole,
)


def _aggregate_by_key(pairs):
    """Group (key, amount) pairs by key and return a (*key, count, sum) row for each group."""
    return [
        (*key, len(group), total(value for _, value in group))
        for key, group in group_by(pairs, lambda pair: pair[0]).items()
    ]


def invoiced_by_country_quarter(data):
    countries = {row[0]: row[3] for row in dimensions.merge_organizations(data)}
    return _aggregate_by_key(
        ((countries.get(row[7]), row[6], date.year, (date.month + 2) // 3), row[12])
        for row in facts.load_invoices(data)
        if not row[15] and (date := calendar(row[9]))
    )


def ledger_trial_balance(data):
    postings = defaultdict(lambda: ([], []))
    for *_, debit, credit, value, currency, _, period in facts.merge_posting_details(
        data
    ):
        if value is not None:
            postings[period, currency, debit][0].append(value)
            postings[period, currency, credit][1].append(value)
    return [
        (*key, len(dr + cr), sum(dr), sum(cr), sum(dr) - sum(cr))
        for key, (dr, cr) in postings.items()
    ]


def invoiced_by_party_role(data):
    latest = {doc.key: doc for doc in data.last("AR")}
    return _aggregate_by_key(
        (
            (code, role, clean(latest[key].header("LocalCurrency"), "Code")),
            amount(latest[key]),
        )
        for bridge, key, code, role in facts.merge_bridges(data)
        if bridge == "invoice_organization"
        and not token_flag(latest[key].value("IsCancelled"))
    )


def invoice_revisions(data):
    columns = ("local_total", "outstanding", "due_date_key", "is_cancelled")
    rows = []

    def get_values(doc):
        return (
            amount(doc),
            number(doc.value("OutstandingAmount")),
            day(doc.value("DueDate")),
            token_flag(doc.value("IsCancelled")),
        )

    for key, versions in group_by(data.documents("AR"), lambda doc: doc.key).items():
        for version_no, (prev, doc) in enumerate(zip(versions, versions[1:]), 2):
            if changed := ",".join(
                name
                for name, old, new in zip(columns, get_values(prev), get_values(doc))
                if old != new
            ):
                rows.append(
                    (
                        key,
                        version_no,
                        *doc.place,
                        changed,
                        amount(prev),
                        *get_values(doc),
                    )
                )
    return rows


def container_utilization(data):
    def read_weight_kg(element, name):
        weight = number(text(element, name), 3)
        factor = {"KG": 1, "LB": Decimal("0.45359237"), "T": 1000}.get(
            clean(element, "WeightUnit/Code")
        )
        return None if weight is None or factor is None else float(weight * factor)

    rows = []
    for doc in data.last("CSL"):
        lines = [
            line
            for shipment in (doc.shipment, *doc.subs)
            for line in members(shipment, "PackingLine")
        ]
        for container in deduplicate(
            members(doc.shipment, "Container"),
            lambda container: whole(text(container, "Link")),
        ):
            if (link := whole(text(container, "Link"))) is not None:
                weights = [
                    read_weight_kg(line, "Weight")
                    for line in lines
                    if whole(text(line, "ContainerLink")) == link
                ]
                packed_kg = total(weights)
                capacity_kg = read_weight_kg(container, "WeightCapacity")
                utilization = (
                    packed_kg / capacity_kg
                    if packed_kg is not None and (capacity_kg or 0) > 0
                    else None
                )
                number_and_type = text(container, "ContainerNumber"), text(
                    container, "ContainerType/Code"
                )
                rows.append(
                    (
                        doc.ref,
                        link,
                        *number_and_type,
                        len(weights),
                        packed_kg,
                        capacity_kg,
                        utilization,
                    )
                )
    return rows


def compute_distances(neighbours, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def organization_clusters(data):
    neighbours, rows = defaultdict(set), {}
    for row in data.dim_registrations:
        reg_value = re.sub("[^A-Za-z0-9]", "", row.reg_value).upper()
        if len(reg_value) >= 5 and data.org(row.org_key) is not None:
            neighbours[reg_value].add(row.org_key)
            neighbours[row.org_key].add(reg_value)
    for row in data.dim_organizations:
        if row.org_code not in rows:
            codes = [
                data.org(node)
                for node in compute_distances(neighbours, row.org_key)
                if isinstance(node, int)
            ]
            rows |= {code: (code, min(codes), len(codes)) for code in codes}
    return list(rows.values())


def port_connections(data):
    lanes = defaultdict(set)
    for leg in data.fact_transport_legs:
        ports = data.code(leg.loading_port_key), data.code(leg.discharge_port_key)
        if None not in ports:
            lanes[ports[0]].add(ports[1])
    return [
        (start, end, legs)
        for start in lanes
        for end, legs in compute_distances(lanes, start).items()
        if legs
    ]


def stream_load(data):
    rows = {
        ("invoice", r.invoice_number): ("stored", None, None, r.local_total)
        for r in data.fact_invoices
    }
    rows |= {
        ("shipment", r.shipment_ref): ("stored", None, None, r.total_weight)
        for r in data.fact_shipments
    }
    rows |= {
        ("invoice", doc.key): ("ar", *doc.place, amount(doc))
        for doc in data.documents("AR")
    }
    for ref, doc in facts.resolve_source_documents(
        data, data.names["shipment_key"].values()
    ).items():
        if doc:
            rows["shipment", ref] = (
                doc.family.lower(),
                *doc.place,
                number(text(doc.shipment, "TotalWeight")),
            )
    return [(*key, *row) for key, row in rows.items()]


def stream_shipment_milestones(data):
    rows = []
    for doc in data.last("CSL", facts.milestones_of):
        milestones = [
            (text(m, "EventCode"), day(text(m, "ActualDate")))
            for m in facts.milestones_of(doc)
        ]
        reached = sorted((m for m in milestones if calendar(m[1])), key=lambda m: m[1])
        next_event = next(
            (event for event, date_key in milestones if not calendar(date_key)), None
        )
        rows.append(
            (
                doc.ref,
                doc.name,
                len(milestones),
                len(reached),
                *(reached[-1] if reached else (None, None)),
                next_event,
            )
        )
    return rows


def stream_ingestion_log(data):
    logged_names = {row.file_name for row in data.file_log}
    return [
        (
            name,
            len(files),
            len({f.content for f in files}),
            files[0].folder,
            min(f.landed_at for f in files).date(),
            name in logged_names,
        )
        for name, files in group_by(data.day_files, lambda file: file.name).items()
    ]


def stream_hourly_files(data):
    lags_by_hour = defaultdict(list)
    for file in data.day_files:
        date_key, time = parse_file_name_timestamp(file.name)
        if calendar(date_key) and re.match("([01].|2[0-3]):[0-5].:[0-5]", time):
            produced_at = datetime.datetime.fromisoformat(
                f"{calendar(date_key)}T{time[:8]}"
            )
            lags_by_hour[file.family, date_key, produced_at.hour].append(
                (file.landed_at - produced_at).total_seconds()
            )
    return [
        (*key, len(lags), sum(lag > 86400 for lag in lags), math.floor(max(lags)))
        for key, lags in lags_by_hour.items()
    ]


def stream_open_receivables(data):
    return _aggregate_by_key(
        ((row[4], row[6]), row[13])
        for row in facts.load_invoices(data)
        if row[13] and not row[15]
    )


def stream_match_invoices(data):
    shipments = group_by(data.documents("CSL"), lambda doc: doc.ref)
    stored_refs = set(data.names["shipment_key"].values())
    rows = []
    for doc in data.documents("AR"):
        if doc.ref:
            matches = [
                shipment
                for shipment in shipments[doc.ref]
                if abs(shipment.landed_at - doc.landed_at) <= datetime.timedelta(7)
            ]
            earliest_file = (
                min(matches, key=lambda shipment: shipment.landed_at).name
                if matches
                else None
            )
            status = (
                "matched"
                if matches
                else "stored" if doc.ref in stored_refs else "missing"
            )
            rows.append(
                (*doc.place, doc.key, doc.ref, len(matches), earliest_file, status)
            )
    return rows


def job_profitability(data):
    rows = []
    shipment_costings = [
        row[4:] for row in facts.merge_job_costing(data) if row[0] == "CSL"
    ]
    for (currency, branch), jobs in group_by(
        shipment_costings, lambda row: row[:2]
    ).items():
        cost, revenue, profit, in_progress = (
            total(row[column] for row in jobs) for column in range(2, 6)
        )
        loss_count = sum(row[4] is not None and row[4] < 0 for row in jobs)
        margin = (
            float(profit) / float(revenue) if profit is not None and revenue else None
        )
        rows.append(
            (
                branch,
                currency,
                len(jobs),
                loss_count,
                revenue,
                cost,
                profit,
                in_progress,
                margin,
            )
        )
    return rows


def exception_resolution(data):
    def parse_dates(exception):
        return [
            calendar(day(text(exception, name)))
            for name in ("RaisedDate", "ResolvedDate")
        ]

    latest = [
        (family, exc)
        for family in ("AR", "CSL")
        for doc in data.last(family, lambda doc: doc.all("Exception"))
        for exc in doc.all("Exception")
    ]
    rows = []
    for key, group in group_by(
        latest, lambda pair: (pair[0], text(pair[1], "Code"), text(pair[1], "Severity"))
    ).items():
        group = [exc for _, exc in group]
        unresolved = [exc for exc in group if not true_flag(text(exc, "IsResolved"))]
        oldest_open = min(
            (day(text(exc, "RaisedDate")) for exc in unresolved if parse_dates(exc)[0]),
            default=None,
        )
        resolved = [exc for exc in group if exc not in unresolved]
        durations = [
            (end - start).days
            for start, end in map(parse_dates, resolved)
            if start and end
        ]
        rows.append(
            (
                *key,
                len(group),
                len(unresolved),
                oldest_open,
                sum(durations) / len(durations) if durations else None,
            )
        )
    return rows


def arrival_slippage(data):
    def get_eta(doc):
        arrivals = [
            day(text(leg, "EstimatedArrival"))
            for leg in members(doc.shipment, "TransportLeg")
        ]
        return max(filter(calendar, arrivals), default=None)

    rows = []
    for ref, versions in group_by(data.documents("CSL"), lambda doc: doc.ref).items():
        etas = list(filter(None, map(get_eta, versions)))
        if len(set(etas)) > 1:
            rows.append(
                (
                    ref,
                    len(etas),
                    etas[0],
                    etas[-1],
                    max(etas),
                    (calendar(etas[-1]) - calendar(etas[0])).days,
                )
            )
    return rows
