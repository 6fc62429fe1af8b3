import re

from tests.brute_force.terms import (
    NEW_KEY,
    children,
    clean,
    day,
    find,
    deduplicate,
    members,
    parse_date_and_time,
    number,
    read_present_flag,
    strict_flag,
    text,
    token_flag,
    total,
    true_flag,
    whole,
)

EMISSION_PATH = "GreenhouseGasEmission/CO2e"


def _read_texts(element, paths):
    return [text(element, path) for path in paths.split()]


def _read_codes(element, names):
    return [clean(element, f"{name}/Code") for name in names.split()]


def _read_numbers(element, paths, scale=4):
    return [number(value, scale) for value in _read_texts(element, paths)]


def load_invoices(data):
    rows = {
        r.invoice_number: (
            r.invoice_key,
            None,
            None,
            *map(data.code, (r.company_key, r.branch_key, r.local_currency_key)),
        )
        + (
            data.org(r.org_key),
            r.job_number,
            r.transaction_date_key,
            r.due_date_key,
            r.term_days,
        )
        + (r.local_total, r.outstanding, r.exchange_rate, r.is_cancelled)
        for r in data.fact_invoices
    }
    for d in data.documents("AR"):
        rows[d.key] = (
            rows.get(d.key, [NEW_KEY])[0],
            d.name,
            next(
                (
                    text(s, "Key")
                    for s in members(d.context, "DataSource")
                    if text(s, "Type")
                ),
                None,
            ),
            clean(d.context, "Company/Code"),
            clean(d.header("Branch"), "Code"),
            clean(d.header("LocalCurrency"), "Code"),
            next(
                filter(
                    None,
                    (
                        clean(a, "OrganizationCode")
                        for a in d.all("OrganizationAddress")
                    ),
                ),
                None,
            ),
            text(d.header("Job"), "Type") and text(d.header("Job"), "Key"),
            day(d.value("TransactionDate")),
            day(d.value("DueDate")),
            whole(d.value("InvoiceTermDays")),
            number(d.value("LocalTotal")),
            number(d.value("OutstandingAmount")),
            number(d.value("ExchangeRate"), 6),
            token_flag(d.value("IsCancelled")),
        )
    return [(key, *row) for key, row in rows.items()]


def load_shipments(data):
    rows = {
        r.shipment_ref: (
            r.shipment_key,
            None,
            r.consol_job,
            data.code(r.company_key),
            data.code(r.branch_key),
        )
        + (
            r.trigger_date_key,
            data.code(r.loading_port_key),
            data.code(r.discharge_port_key),
        )
        + (
            data.code(r.container_mode_key),
            data.code(r.weight_unit_key),
            r.total_weight,
            r.total_volume,
            r.co2e,
        )
        + (data.code(r.co2e_unit_key), r.container_count, r.is_hazardous)
        for r in data.fact_shipments
    }
    for d in data.documents("CSL"):
        rows[d.key] = (
            rows.get(d.key, [NEW_KEY])[0],
            d.name,
            d.consol,
            *_read_codes(d.context, "Company EventBranch"),
            day(text(d.context, "TriggerDate")),
            *_read_codes(
                d.shipment,
                "PortOfLoading PortOfDischarge ContainerMode TotalWeightUnit",
            ),
            number(text(d.shipment, "TotalWeight")),
            number(text(d.shipment, "TotalVolume"), 6),
            number(text(d.shipment, EMISSION_PATH)),
            clean(d.shipment, f"{EMISSION_PATH}Unit/Code"),
            whole(text(d.shipment, "ContainerCount")),
            read_present_flag(d.shipment, "IsHazardous"),
        )
    return [(key, *row) for key, row in rows.items()]


def resolve_source_documents(data, stored, offers=lambda document: True):
    """Map each shipment reference to its source document, or to None if the existing data is retained."""
    sources = dict.fromkeys(stored)
    for d in data.documents():
        if d.ref and offers(d) and (not d.is_invoice or d.ref not in sources):
            sources[d.ref] = d
    return sources


def merge_shipment_precedence(data):
    stored = {r.shipment_ref: r for r in data.fact_shipments}
    rows = []
    for ref, d in resolve_source_documents(data, stored).items():
        if d is None:
            r = stored[ref]
            codes = map(
                data.code,
                (r.loading_port_key, r.discharge_port_key, r.container_mode_key),
            )
            values = r.total_weight, r.co2e, data.code(r.co2e_unit_key), r.is_hazardous
            rows.append((ref, "stored", None, r.consol_job, *codes, *values))
        else:
            codes = _read_codes(
                d.shipment, "PortOfLoading PortOfDischarge ContainerMode"
            )
            unit = (
                None if d.is_invoice else clean(d.shipment, f"{EMISSION_PATH}Unit/Code")
            )
            values = (
                *_read_numbers(d.shipment, f"TotalWeight {EMISSION_PATH}"),
                unit,
                read_present_flag(d.shipment, "IsHazardous"),
            )
            rows.append((ref, d.family.lower(), d.name, d.consol, *codes, *values))
    return rows


def resolve_sub_shipments(data):
    """Return (shipment reference, position, source document, sub-shipment) tuples.

    The sub-shipment is an XML element, or a stored row when the source document is None.
    """
    return [
        (ref, position, d, sub)
        for ref, d in resolve_source_documents(
            data, data.stored_subs, lambda d: d.subs
        ).items()
        for position, sub in enumerate(d.subs if d else data.stored_subs[ref], 1)
    ]


def merge_sub_shipments(data):
    return [
        (
            (ref, position, d.family.lower(), text(sub, "WayBillNumber"))
            + (
                text(sub, "TransportMode/Description") or text(sub, "TransportMode"),
                *_read_codes(sub, "PortOfOrigin PortOfDestination"),
            )
            + (
                *_read_numbers(sub, "GoodsValue TotalWeight"),
                whole(text(sub, "TotalNoOfPacks")),
            )
            if d
            else (
                ref,
                position,
                "stored",
                sub.waybill_number,
                sub.transport_mode,
                data.code(sub.origin_port_key),
            )
            + (
                data.code(sub.destination_port_key),
                sub.goods_value,
                sub.total_weight,
                sub.pack_count,
            )
        )
        for ref, position, d, sub in resolve_sub_shipments(data)
    ]


def load_sub_shipment_children(data):
    return [
        (ref, position, d.family.lower())
        + tuple(
            len(members(sub, name))
            for name in ("PackingLine", "Container", "AdditionalReference")
        )
        + (0 if d.is_invoice else len(members(sub, "Milestone")),)
        + tuple(
            _read_numbers(
                find(sub, "JobCosting"), "TotalCost TotalRevenue TotalJobProfit"
            )
        )
        for ref, position, d, sub in resolve_sub_shipments(data)
        if d
    ]


def match_invoice_sub_shipments(data):
    rows = []
    for d in data.documents("AR"):
        stored_subs = data.stored_subs.get(d.ref, [])
        for position, sub in enumerate(d.subs if d.ref else [], 1):
            waybill = text(sub, "WayBillNumber")
            matched_keys = [
                s.sub_shipment_key
                for s in stored_subs
                if (s.waybill_number or None) == waybill
            ]
            action = "refresh" if matched_keys else "skip" if stored_subs else "insert"
            rows.append(
                (
                    *d.place,
                    position,
                    d.ref,
                    waybill,
                    action,
                    min(matched_keys, default=None),
                )
            )
    return rows


def cascade_sub_shipment_deletes(data):
    subs_to_delete = {
        s.sub_shipment_key: d.ref
        for d in data.documents("CSL")
        if d.subs
        for s in data.stored_subs.get(d.ref, [])
    }
    return [
        (table, next(iter(vars(row).values())), subs_to_delete[row.sub_shipment_key])
        for table in (
            "fact_sub_shipments",
            "fact_charge_lines",
            "fact_transport_legs",
            "fact_milestones",
        )
        for row in getattr(data, table)
        if row.sub_shipment_key in subs_to_delete
    ]


def _deduplicate_legs(document, legs):
    def get_dedup_key(leg):
        ports_and_voyage = [
            (value or "").upper()
            for value in (
                *_read_codes(leg, "PortOfLoading PortOfDischarge"),
                text(leg, "VoyageFlightNo"),
            )
        ]
        vessel = text(leg, "VesselLloydsIMO") or (text(leg, "VesselName") or "").upper()
        times = [
            text(leg, prefix + event)
            for prefix in ("Actual", "Estimated", "Scheduled")
            for event in ("Arrival", "Departure")
        ]
        return (
            whole(text(leg, "LegOrder")) or 0,
            *ports_and_voyage,
            (text(leg, "TransportMode") or "").lower(),
            vessel,
            *times,
        )

    return deduplicate(legs, get_dedup_key) if document.is_invoice else legs


def _parse_leg(leg):
    return whole(text(leg, "LegOrder")), *_read_codes(
        leg, "PortOfLoading PortOfDischarge"
    )


def _read_stored_leg(data, leg):
    return (
        leg.leg_order,
        data.code(leg.loading_port_key),
        data.code(leg.discharge_port_key),
    )


def refreshed(data, name, parse, stored):
    """Return the child rows of each resolved sub-shipment by source, with later invoices overwriting AR rows."""
    subs_by_waybill, result = {}, {}
    for ref, position, d, sub in resolve_sub_shipments(data):
        result[ref, position] = {d.family: parse(d, sub)} if d else stored(sub)
        subs_by_waybill.setdefault(
            (ref, text(sub, "WayBillNumber") if d else sub.waybill_number or None),
            (position, d),
        )
    for invoice in data.documents("AR"):
        for sub in invoice.subs:
            position, d = subs_by_waybill.get(
                (invoice.ref, text(sub, "WayBillNumber")), (None, None)
            )
            if (
                position
                and members(sub, name)
                and (d is None or invoice.place > d.place)
            ):
                result[invoice.ref, position]["AR"] = parse(invoice, sub)
    return [
        (*sub_key, source, position, *row)
        for sub_key, rows_by_source in result.items()
        for source, rows in rows_by_source.items()
        for position, row in enumerate(rows, 1)
    ]


def refresh_sub_shipment_legs(data):
    def parse_legs(d, sub):
        return [
            (*_parse_leg(leg), *parse_date_and_time(text(leg, "EstimatedArrival")))
            for leg in _deduplicate_legs(d, members(sub, "TransportLeg"))
        ]

    def read_stored_legs(sub):
        rows_by_source = {}
        for leg in data.under("fact_transport_legs", "sub_shipment_key").get(
            sub.sub_shipment_key, []
        ):
            row = (
                *_read_stored_leg(data, leg),
                leg.est_arrival_date_key,
                leg.est_arrival_time,
            )
            rows_by_source.setdefault(leg.doc_source, []).append(row)
        return rows_by_source

    return refreshed(data, "TransportLeg", parse_legs, read_stored_legs)


def sub_shipment_dates(data):
    def parse_dates(d, sub):
        dates = [event_date(date) for date in members(sub, "Date")]
        return deduplicate(dates, tuple) if d.is_invoice else dates

    return refreshed(data, "Date", parse_dates, lambda sub: {})


def _find_header_costing(document):
    return next(
        (c for c in document.all("JobCosting") if document.outside(c, "SubShipment")),
        None,
    )


def _parse_charge_key(line):
    return whole(text(line, "DisplaySequence")) or 0, text(line, "ChargeCode/Code")


def _parse_charge_amounts(line):
    return *_read_numbers(line, "CostLocalAmount SellLocalAmount"), strict_flag(
        text(line, "SellIsPosted")
    )


def merge_invoice_charge_lines(data):
    rows = [
        (
            invoice,
            r.display_sequence,
            r.charge_code or None,
            None,
            r.description,
            data.org(r.debtor_org_key),
        )
        + (
            data.org(r.creditor_org_key),
            r.cost_local_amount,
            r.sell_local_amount,
            r.sell_is_posted,
        )
        + (r.posted_number, r.paid_date_key)
        for invoice, lines in data.under("fact_charge_lines", "invoice_key").items()
        for r in lines
    ]
    rows += [
        (
            d.key,
            *_parse_charge_key(line),
            d.name,
            text(line, "Description"),
            clean(line, "Debtor/Key"),
            clean(line, "Creditor/Key"),
        )
        + (
            *_parse_charge_amounts(line),
            text(line, "SellPostedTransaction/Number"),
            day(text(line, "SellPostedTransaction/FullyPaidDate")),
        )
        for d in data.documents("AR")
        for costing in (
            _find_header_costing(d),
            *(find(sub, "JobCosting") for sub in d.subs),
        )
        for line in members(costing, "ChargeLine")
    ]
    return deduplicate(rows, lambda row: row[:3])


def merge_shipment_charge_lines(data):
    def parse_lines(d, parent):
        lines = members(find(parent, "JobCosting"), "ChargeLine")
        return [
            (
                d.family,
                *_parse_charge_key(line),
                d.name,
                text(line, "Description"),
                *_parse_charge_amounts(line),
            )
            for line in lines
        ]

    def read_stored_lines(parent_column, name):
        return [
            (
                r.doc_source,
                r.display_sequence,
                r.charge_code or None,
                None,
                r.description,
            )
            + (r.cost_local_amount, r.sell_local_amount, r.sell_is_posted)
            for r in data.under("fact_charge_lines", parent_column).get(name, [])
        ]

    lines_by_parent = {
        (ref, 0): read_stored_lines("shipment_key", ref)
        for ref in data.names["shipment_key"].values()
    }
    for d in data.documents("CSL"):
        if incoming_lines := parse_lines(d, d.shipment):
            lines_by_parent[d.ref, 0] = [
                line for line in lines_by_parent.get((d.ref, 0), []) if line[0] != "CSL"
            ] + incoming_lines
    for ref, position, d, sub in resolve_sub_shipments(data):
        lines_by_parent[ref, position] = (
            parse_lines(d, sub)
            if d
            else read_stored_lines("sub_shipment_key", sub.sub_shipment_key)
        )
    return deduplicate(
        [
            (*parent, *line)
            for parent, lines in lines_by_parent.items()
            for line in lines
        ],
        lambda row: row[:5],
    )


def merge_job_costing(data):
    measures = (
        "TotalCost TotalRevenue TotalJobProfit TotalWIP TotalAccrual AgentRevenue"
    )
    rows = {}
    for d in data.documents():
        header_costing = (
            _find_header_costing(d) if d.is_invoice else find(d.shipment, "JobCosting")
        )
        sub_measures = [
            _read_numbers(costing, measures)
            for sub in d.subs
            if (costing := find(sub, "JobCosting")) is not None
        ]
        if header_costing is not None:
            rows[d.family, d.key] = (
                d.name,
                "header",
                *_read_codes(header_costing, "Currency Branch"),
                *_read_numbers(header_costing, measures),
            )
        elif d.is_invoice and sub_measures:
            rows[d.family, d.key] = (
                d.name,
                "rollup",
                None,
                None,
                *map(total, zip(*sub_measures)),
            )
    return [(*key, *row) for key, row in rows.items()]


def _extract_journals(data):
    """Yield (deduplication key, document, position, sequence number, element) for each posting journal."""
    for d in data.documents("AR"):
        for position, journal in enumerate(
            children(d.first("PostingJournalCollection"), "PostingJournal"), 1
        ):
            sequence = whole(text(journal, "Sequence"))
            yield (
                d.key,
                (d.place, position) if sequence is None else sequence,
            ), d, position, sequence, journal


def merge_posting_journals(data):
    return [
        (
            *d.place,
            position,
            d.key,
            sequence,
            *_read_texts(j, "ChargeCode/Code GLAccount/AccountCode"),
            day(text(j, "GLPostDate")),
        )
        + (
            *_read_numbers(j, "LocalAmount LocalGSTVATAmount LocalTotalAmount"),
            text(j, "VATTaxID/TaxCode"),
        )
        + (
            number(text(j, "VATTaxID/TaxRate"), 4, 9),
            strict_flag(text(j, "IsFinalCharge")),
        )
        for _, d, position, sequence, j in deduplicate(
            _extract_journals(data), lambda journal: journal[0]
        )
    ]


def merge_posting_details(data):
    latest_journals = {
        key: fields
        for key, *fields in _extract_journals(data)
        if members(fields[-1], "PostingJournalDetail")
    }
    return [
        (
            *d.place,
            position,
            detail_position,
            d.key,
            sequence,
            *_read_texts(
                detail, "DebitGLAccount/AccountCode CreditGLAccount/AccountCode"
            ),
        )
        + (number(text(detail, "PostingAmount")), clean(detail, "PostingCurrency/Code"))
        + (day(text(detail, "PostingDate")), text(detail, "PostingPeriod"))
        for d, position, sequence, journal in latest_journals.values()
        for detail_position, detail in enumerate(
            members(journal, "PostingJournalDetail"), 1
        )
    ]


def merge_invoice_legs(data):
    def get_invoice_legs(d):
        return _deduplicate_legs(
            d,
            [
                leg
                for leg in d.collected("TransportLeg")
                if d.outside(leg, "Shipment", "SubShipment")
            ],
        )

    return [
        (
            d.key,
            position,
            *_parse_leg(leg),
            *_read_texts(leg, "TransportMode VesselName VoyageFlightNo"),
        )
        + (
            clean(leg, "Carrier/OrganizationCode"),
            *parse_date_and_time(text(leg, "EstimatedArrival")),
            day(text(leg, "ActualArrival")),
        )
        for d in data.last("AR")
        for position, leg in enumerate(get_invoice_legs(d), 1)
    ]


def merge_shipment_legs(data):
    routes = {}
    for ref, legs in data.under("fact_transport_legs", "shipment_key").items():
        for leg in legs:
            attributes = (
                leg.transport_mode,
                data.org(leg.carrier_org_key),
                leg.est_arrival_date_key,
                leg.act_arrival_date_key,
            )
            routes.setdefault((ref, leg.doc_source), []).append(
                (None, *_read_stored_leg(data, leg), *attributes)
            )
    for d in data.documents():
        if d.ref and members(d.shipment, "TransportLeg"):
            routes[d.ref, d.family] = [
                (
                    d.name,
                    *_parse_leg(leg),
                    text(leg, "TransportMode"),
                    clean(leg, "Carrier/OrganizationCode"),
                )
                + tuple(map(day, _read_texts(leg, "EstimatedArrival ActualArrival")))
                for leg in _deduplicate_legs(d, members(d.shipment, "TransportLeg"))
            ]
    return [
        (
            ref,
            source,
            position,
            leg[0],
            source == "CSL" or (ref, "CSL") not in routes,
            *leg[1:],
        )
        for (ref, source), legs in routes.items()
        for position, leg in enumerate(legs, 1)
    ]


def _build_replacement_rows(data, listed, parse, offers=None):
    return [
        (d.family, d.key, position, *parse(d, element))
        for d in data.last(offers=offers or listed)
        for position, element in enumerate(listed(d), 1)
    ]


def event_date(date):
    code, description, value = _read_texts(date, "Type/Code Type/Description Value")
    timestamp = text(date, "DateTime") or (
        value if re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d", value or "", re.ASCII) else None
    )
    return code if code or description else text(date, "Type"), *parse_date_and_time(
        timestamp
    )


def _get_shipment_dates(d):
    if d.is_invoice:
        return deduplicate(children(d.header("DateCollection"), "Date"), event_date)
    return members(d.shipment, "Date")


def merge_event_dates(data):
    def parse_event_date(d, date):
        code, *date_and_time = event_date(date)
        is_estimate = token_flag(text(date, "IsEstimate"))
        return (
            code,
            text(date, "Type/Description"),
            *date_and_time,
            *_read_texts(date, "DateTime Value TimeZone"),
            is_estimate,
        )

    return _build_replacement_rows(data, _get_shipment_dates, parse_event_date)


def merge_embedded_shipment_dates(data):
    dates_by_shipment = {}
    for d in data.documents("AR"):
        header_dates = members(d.shipment, "Date") + children(
            d.header("DateCollection"), "Date"
        )
        if d.ref and header_dates:
            sub_date_keys = {
                event_date(date) for sub in d.subs for date in members(sub, "Date")
            }
            dates_by_shipment[d.ref] = [
                date
                for date in deduplicate(header_dates, event_date)
                if event_date(date) not in sub_date_keys
            ]
    return [
        (ref, position, *event_date(date), token_flag(text(date, "IsEstimate")))
        for ref, dates in dates_by_shipment.items()
        for position, date in enumerate(dates, 1)
    ]


def milestones_of(d):
    return (
        d.all("Milestone")
        if d.is_invoice
        else children(d.first("MilestoneCollection"), "Milestone")
    )


def merge_milestones(data):
    milestone_groups = {}
    for entity in ("invoice", "shipment"):
        for natural_key, stored_rows in data.under(
            "fact_milestones", f"{entity}_key"
        ).items():
            for r in stored_rows:
                times = (
                    r.estimated_date_key,
                    r.estimated_time,
                    r.actual_date_key,
                    r.actual_time,
                )
                row = None, r.event_code, r.seq_no, *times
                milestone_groups.setdefault(
                    (entity, natural_key, r.doc_source), []
                ).append(row)
    for d in data.last(offers=milestones_of):
        milestone_groups["invoice" if d.is_invoice else "shipment", d.key, d.family] = [
            (d.name, text(m, "EventCode"), whole(text(m, "Sequence")))
            + (
                *parse_date_and_time(text(m, "EstimatedDate")),
                *parse_date_and_time(text(m, "ActualDate")),
            )
            for m in milestones_of(d)
        ]
    return [
        (*key, position, *row)
        for key, rows in milestone_groups.items()
        for position, row in enumerate(rows, 1)
    ]


def merge_exceptions(data):
    def parse_exception(d, element):
        return (
            *_read_texts(element, "ExceptionID Code Severity Description"),
            true_flag(text(element, "IsResolved")),
            text(element, "Actioned") and token_flag(text(element, "Actioned")) is True,
            *parse_date_and_time(text(element, "RaisedDate")),
            day(text(element, "ResolvedDate")),
            whole(text(element, "DurationHours")),
            *_read_texts(element, "Location/Code Staff/Code"),
        )

    return _build_replacement_rows(data, lambda d: d.all("Exception"), parse_exception)


def merge_notes(data):
    def parse_note(d, note):
        return (
            *_read_texts(note, "Description NoteText"),
            read_present_flag(note, "IsCustomDescription"),
            *_read_texts(note, "NoteContext/Code Visibility/Code"),
            d.parents[note].get("Content") or None,
        )

    return _build_replacement_rows(data, lambda d: d.collected("Note"), parse_note)


def merge_message_numbers(data):
    rows = [
        (d.family, d.key, message.get("Type") or None, text(message), *d.place)
        + (
            *_read_codes(d.context, "Company EventDepartment EventUser"),
            clean(d.context, "DataProvider"),
        )
        for d in data.documents()
        for message in children(d.first("MessageNumberCollection"), "MessageNumber")
        if text(message)
    ]
    return deduplicate(rows, lambda row: row[:4])


def merge_additional_references(data):
    def get_references(d):
        return (
            d.collected("AdditionalReference")
            if d.is_invoice
            else members(d.shipment, "AdditionalReference")
        )

    def parse_reference(d, reference):
        return *_read_texts(
            reference,
            "Type/Code ReferenceNumber ContextInformation CountryOfIssue/Code",
        ), *parse_date_and_time(text(reference, "IssueDate"))

    return _build_replacement_rows(data, get_references, parse_reference)


def _merge_cargo(data, name, parse, identity=id):
    def get_cargo_elements(d):
        all_elements = [
            member
            for parent in (d.shipment, *d.subs)
            for member in members(parent, name)
        ]
        return (
            deduplicate(all_elements, identity)
            if d.is_invoice
            else members(d.shipment, name)
        )

    return _build_replacement_rows(
        data,
        get_cargo_elements,
        parse,
        lambda d: d.shipment is not None if d.is_invoice else get_cargo_elements(d),
    )


def merge_packing_lines(data):
    def parse_packing_line(d, line):
        return (
            *_read_texts(
                line, "PackingLineID Commodity/Code GoodsDescription HarmonisedCode"
            ),
            *_read_codes(line, "PackType WeightUnit"),
            *map(whole, _read_texts(line, "ContainerLink PackQty")),
            *_read_numbers(line, "Weight Volume", 3),
            read_present_flag(line, "RequiresTemperatureControl"),
        )

    return _merge_cargo(data, "PackingLine", parse_packing_line)


def merge_containers(data):
    def get_container_key(container):
        return *_read_texts(container, "ContainerJobID ContainerNumber"), whole(
            text(container, "Link")
        )

    def parse_container(d, container):
        return (
            *get_container_key(container),
            *_read_texts(container, "ContainerType/Code Seal"),
            *_read_numbers(container, "TareWeight GrossWeight", 3),
            true_flag(text(container, "IsDamaged")),
            *parse_date_and_time(text(container, "FCLWharfGateIn")),
        )

    return _merge_cargo(data, "Container", parse_container, get_container_key)


def merge_bridges(data):
    links = set()
    for d in data.documents():
        bridge = "invoice_organization" if d.is_invoice else "shipment_organization"
        for address in d.all("OrganizationAddress"):
            links.add(
                (
                    bridge,
                    d.key,
                    clean(address, "OrganizationCode"),
                    text(address, "AddressType") or "",
                )
            )
        for role in members(d.context, "RecipientRole") if d.is_invoice else []:
            links.add(("invoice_recipient_role", d.key, clean(role, "Code"), ""))
    return [link for link in links if link[2]]


def _get_header_members(data, listed, offers=None):
    return [
        (d, member) for d in data.last(offers=offers or listed) for member in listed(d)
    ]


def _get_sub_shipment_members(data, listed):
    return [
        (d, member)
        for _, _, d, sub in resolve_sub_shipments(data)
        if d
        for member in listed(d, sub)
    ]


def _get_refreshed_members(data, name, dedup_fn):
    def get_members(d, sub):
        return [(d, member) for member in dedup_fn(d, members(sub, name))]

    return [row[-2:] for row in refreshed(data, name, get_members, lambda sub: {})]


def _get_loaded_legs(data):
    def get_invoice_legs(d):
        invoice_legs = [
            leg
            for leg in d.collected("TransportLeg")
            if d.outside(leg, "Shipment", "SubShipment")
        ]
        return _deduplicate_legs(d, invoice_legs)

    route_documents = {
        (d.ref, d.family): d
        for d in data.documents()
        if d.ref and members(d.shipment, "TransportLeg")
    }
    return [
        *_get_header_members(data, get_invoice_legs, lambda d: d.is_invoice),
        *(
            (d, leg)
            for d in route_documents.values()
            for leg in _deduplicate_legs(d, members(d.shipment, "TransportLeg"))
        ),
        *_get_refreshed_members(data, "TransportLeg", _deduplicate_legs),
    ]


def _get_loaded_dates(data):
    def deduplicate_dates(d, dates):
        return deduplicate(dates, event_date) if d.is_invoice else dates

    embedded_dates = {}
    for d in data.documents("AR"):
        if d.ref and (
            header_dates := members(d.shipment, "Date") + _get_shipment_dates(d)
        ):
            sub_date_keys = {
                event_date(date) for sub in d.subs for date in members(sub, "Date")
            }
            embedded_dates[d.ref] = [
                (d, date)
                for date in deduplicate_dates(d, header_dates)
                if event_date(date) not in sub_date_keys
            ]
    return (
        _get_header_members(data, _get_shipment_dates)
        + sum(embedded_dates.values(), [])
        + _get_refreshed_members(data, "Date", deduplicate_dates)
    )


def _get_loaded_cargo(data, name, identity=id):
    def get_cargo_elements(d):
        all_elements = [
            member
            for parent in (d.shipment, *d.subs)
            for member in members(parent, name)
        ]
        return (
            deduplicate(all_elements, identity)
            if d.is_invoice
            else members(d.shipment, name)
        )

    header_cargo = _get_header_members(
        data,
        get_cargo_elements,
        lambda d: d.shipment is not None if d.is_invoice else get_cargo_elements(d),
    )
    return header_cargo + _get_sub_shipment_members(
        data, lambda d, sub: members(sub, name)
    )


def _get_loaded_charge_lines(data):
    def get_distinct_lines(parent):
        return deduplicate(
            members(find(parent, "JobCosting"), "ChargeLine"), _parse_charge_key
        )

    stored_lines = [
        ((invoice, r.display_sequence, r.charge_code or None), None, None)
        for invoice, lines in data.under("fact_charge_lines", "invoice_key").items()
        for r in lines
    ]
    incoming_lines = [
        ((d.key, *_parse_charge_key(line)), d, line)
        for d in data.documents("AR")
        for costing in (
            _find_header_costing(d),
            *(find(sub, "JobCosting") for sub in d.subs),
        )
        for line in members(costing, "ChargeLine")
    ]
    return [
        *(
            (d, line)
            for _, d, line in deduplicate(
                stored_lines + incoming_lines, lambda row: row[0]
            )
            if d
        ),
        *_get_header_members(
            data, lambda d: [] if d.is_invoice else get_distinct_lines(d.shipment)
        ),
        *_get_sub_shipment_members(data, lambda d, sub: get_distinct_lines(sub)),
    ]


def _get_loaded_costings(data):
    def get_document_costings(d):
        header_costing = (
            _find_header_costing(d) if d.is_invoice else find(d.shipment, "JobCosting")
        )
        sub_costings = [
            costing for sub in d.subs for costing in children(sub, "JobCosting")[:1]
        ]
        return (
            [header_costing]
            if header_costing is not None
            else [sub_costings] if d.is_invoice and sub_costings else []
        )

    return _get_header_members(data, get_document_costings) + _get_sub_shipment_members(
        data, lambda d, sub: children(sub, "JobCosting")[:1]
    )


def get_loaded_rows(data):
    """Map each fact table to the (document, element) pairs of the rows produced by a full load.

    Rollup rows have a list of elements instead of a single element.
    """

    def get_references(d):
        return (
            d.collected("AdditionalReference")
            if d.is_invoice
            else members(d.shipment, "AdditionalReference")
        )

    def get_container_key(container):
        return *_read_texts(container, "ContainerJobID ContainerNumber"), whole(
            text(container, "Link")
        )

    messages = [
        ((d.family, d.key, message.get("Type") or None, text(message)), d, message)
        for d in data.documents()
        for message in children(d.first("MessageNumberCollection"), "MessageNumber")
        if text(message)
    ]
    journals = [(key, d, journal) for key, d, *_, journal in _extract_journals(data)]
    details_by_journal = {
        key: (d, details)
        for key, d, j in journals
        if (details := members(j, "PostingJournalDetail"))
    }
    return {
        "invoices": [(d, None) for d in data.last("AR")],
        "shipments": [
            (d, d.shipment)
            for d in resolve_source_documents(
                data, data.names["shipment_key"].values()
            ).values()
            if d
        ],
        "sub_shipments": _get_sub_shipment_members(data, lambda d, sub: [sub]),
        "containers": _get_loaded_cargo(data, "Container", get_container_key),
        "packing_lines": _get_loaded_cargo(data, "PackingLine"),
        "transport_legs": _get_loaded_legs(data),
        "charge_lines": _get_loaded_charge_lines(data),
        "job_costing": _get_loaded_costings(data),
        "posting_journals": [
            row[1:] for row in deduplicate(journals, lambda row: row[0])
        ],
        "posting_details": [
            (d, detail)
            for d, details in details_by_journal.values()
            for detail in details
        ],
        "additional_references": _get_header_members(data, get_references)
        + _get_sub_shipment_members(
            data, lambda d, sub: members(sub, "AdditionalReference")
        ),
        "message_numbers": [
            row[1:] for row in deduplicate(messages, lambda row: row[0])
        ],
        "event_dates": _get_loaded_dates(data),
        "milestones": _get_header_members(data, milestones_of)
        + _get_sub_shipment_members(
            data, lambda d, sub: [] if d.is_invoice else members(sub, "Milestone")
        ),
        "exceptions": _get_header_members(data, lambda d: d.all("Exception")),
        "notes": _get_header_members(data, lambda d: d.collected("Note")),
    }
