"""Generate a small, adversarial test dataset. All data is synthetic, and much of it is intentionally invalid.

Business keys and codes have low cardinality to force collisions between versions. Sibling elements are
shuffled, and any value may be missing, blank, whitespace-padded or unparseable.
"""

import datetime
import random
import re
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAMESPACE = "urn:example:freight"
DAYS = [
    "20250707",
    "20250712",
    "20250713",
    "20250714",
    "20250720",
    "20250721",
    "20250731",
    "20250731",
    "20250812",
]

AMOUNTS = [
    "10",
    "0",
    "-3.5",
    "+7.",
    ".25",
    "1.00005",
    "-1.00005",
    "12,50",
    "N/A",
    "1e3",
    "99999999999999.99995",
    "٣",
    ".",
]
INTEGERS = ["1", "1", "2", "2", "3", "002", "0", "-1", "1.0", "2147483648", "٢"]
TIMESTAMPS = [
    "2025-07-09T10:08:15.0365-05:00",
    "2025-07-09T10:08",
    "2025-01-02",
    "2025-02-30T00:00:00",
    "1900-01-01",
    "soon",
    "TBA",
]
FLAGS = ["true", "true", "TRUE", "false", "False", "Y", "no", "1", "0", "maybe"]
WORDS = [
    "plain",
    "Plain",
    "two\u00a0 \n words",
    "a &amp; b",
    "<![CDATA[<b> raw </b>]]>",
    "be<!-- ! -->fore",
    "añejo",
    "😀" * 6,
]
LONG_WORDS = ["x" * 200, "x" * 201, "😀" * 101, "y  " * 100, "z" * 1001]
COUNTRIES = ["XA", "XB", "XC", "xa"]
PORTS = ["XAONE", "XBTWO", "xaone", "XCNEW", "ZZOLD", "X"]
ORGANIZATIONS = ["ORG1", "ORG1", "ORG2", "org2", "NEW  ORG", "ORG7", "ORG8"]
JOBS = [f"S{n}" for n in (1, 1, 1, *range(1, 24))]
NUMBERS = [f"N{n}" for n in (1, 1, 1, *range(1, 22))]


class DocumentGenerator:
    """Generate random XML documents from a seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def leaf(self, names, values, present=0.8):
        elements = []
        for name in names.split():
            for _ in range(self.chance(present) * (1 + self.chance(0.04))):
                value = (
                    self.pick(["", " \u00a0"])
                    if self.chance(0.08)
                    else self.pick(values)
                )
                elements.append(
                    f"<{name}>\n\u2003{value} </{name}>"
                    if self.chance(0.1)
                    else f"<{name}>{value}</{name}>"
                )
        return "".join(elements)

    def node(self, name, *children, present=0.75, attributes=""):
        shuffled = self.random.sample(children, len(children))
        return (
            f"<{name}{attributes}>{''.join(shuffled)}</{name}>"
            if self.chance(present)
            else ""
        )

    def coded(
        self,
        names,
        codes=("A", "B", "a", "NEW CODE", "C"),
        label="Description",
        present=0.6,
    ):
        return "".join(
            self.node(
                name,
                self.leaf("Code", codes, 0.95),
                self.leaf(label, WORDS),
                present=present,
            )
            for name in names.split()
        )

    def many(self, name, make_children, present=0.55, attributes=""):
        if not self.chance(present):
            return ""
        elements = [
            self.node(name, *make_children(), present=1)
            for _ in range(self.pick([0, 1, 2, 3]))
        ]
        if elements and self.chance(0.35):
            elements.append(elements[0].replace("XAONE", "xaone").replace("Sea", "SEA"))
        return self.node(
            f"{name}Collection", *elements, present=1, attributes=attributes
        )

    def party(self, name, code_tag):
        location = self.coded("Country", COUNTRIES, "Name", 0.3) + self.coded(
            "Port", PORTS, "Name", 0.3
        )
        return self.node(
            name,
            self.leaf(code_tag, ORGANIZATIONS),
            self.leaf("CompanyName", WORDS, 0.4),
            location,
            present=0.5,
        )

    def address(self):
        def make_registration():
            return (
                self.coded("Type"),
                self.coded("CountryOfIssue", COUNTRIES, "Name"),
                self.leaf("Value", ["R-11111", "r  2"]),
            )

        return (
            self.leaf("OrganizationCode", ORGANIZATIONS),
            self.leaf("AddressType", ["Debtor", "Shipper"]),
            self.leaf("CompanyName Address1", WORDS + LONG_WORDS),
            self.leaf("City Email GovRegNum", WORDS, 0.5),
            self.coded("GovRegNumType ScreeningStatus", present=0.2),
            self.coded("Country", COUNTRIES, "Name"),
            self.coded("Port", PORTS, "Name"),
            self.many("RegistrationNumber", make_registration),
        )

    def date(self):
        date_type = (
            self.leaf("Type", ["A", "B"]) if self.chance(0.5) else self.coded("Type")
        )
        return (
            date_type,
            self.leaf("DateTime Value", TIMESTAMPS[:3] + ["soon"], 0.6),
            self.leaf("IsEstimate", FLAGS),
        )

    def leg(self):
        return (
            self.leaf("LegOrder", INTEGERS),
            self.coded("PortOfLoading PortOfDischarge", PORTS, "Name"),
            self.leaf("TransportMode", ["Sea", "Air"]),
            self.leaf("VesselName VesselLloydsIMO VoyageFlightNo", ["Sea", "v1"], 0.4),
            self.leaf(
                "EstimatedArrival ActualArrival ScheduledDeparture", TIMESTAMPS, 0.4
            ),
            self.party("Carrier", "OrganizationCode"),
        )

    def charge(self):
        posted_fields = (
            self.leaf("Number", NUMBERS),
            self.leaf("FullyPaidDate DueDate", TIMESTAMPS),
            self.leaf("OutstandingAmount", AMOUNTS),
        )
        return (
            self.leaf("DisplaySequence", INTEGERS),
            self.coded("ChargeCode", ["FRT", "DOC"]),
            self.leaf("Description SellInvoiceType", WORDS + LONG_WORDS[-1:]),
            self.leaf("CostLocalAmount SellLocalAmount", AMOUNTS),
            self.leaf("SellIsPosted", FLAGS),
            self.coded("SellOSCurrency", ["EUR", "NEW"]),
            self.party("Debtor", "Key") + self.party("Creditor", "Key"),
            self.node("SellPostedTransaction", *posted_fields, present=0.3),
        )

    def costing(self, present):
        measures = self.leaf(
            "TotalCost TotalRevenue TotalJobProfit TotalWIP TotalAccrual AgentRevenue",
            AMOUNTS,
        )
        staff = self.coded(
            "Branch HomeBranch Department OperationsStaff", label="Name", present=0.4
        )
        charge_lines = self.many("ChargeLine", self.charge, 0.8)
        return self.node(
            "JobCosting",
            measures,
            staff,
            self.coded("Currency", ["EUR", "USD"]),
            charge_lines,
            present=present,
        )

    def milestone(self):
        return (
            self.leaf("EventCode", ["DEP", "ARV"]),
            self.leaf("Sequence", INTEGERS),
            self.leaf("EstimatedDate ActualDate", TIMESTAMPS),
        )

    def exception(self):
        return (
            self.leaf("ExceptionID Code Severity Description", WORDS, 0.5),
            self.leaf("IsResolved Actioned", FLAGS),
            self.leaf("RaisedDate ResolvedDate", TIMESTAMPS),
            self.leaf("DurationHours", INTEGERS),
            self.coded("Location Staff", label="Name"),
        )

    def notes(self, present=0.3):
        def make_note():
            text = self.leaf("Description NoteText", WORDS + LONG_WORDS)
            return (
                text,
                self.leaf("IsCustomDescription", FLAGS),
                self.coded("NoteContext Visibility"),
                self.notes(0.1),
            )

        return self.many(
            "Note",
            make_note,
            present,
            self.pick(["", ' Content=""', ' Content="Partial"']),
        )

    def entry(self):
        text_fields = self.leaf("ReferenceNumber ContextInformation", WORDS)
        return (
            self.coded("Type"),
            text_fields,
            self.coded("CountryOfIssue", ["XA", "QQ"], "Name"),
            self.leaf("IssueDate", TIMESTAMPS),
        )

    def packing_line(self):
        return (
            self.leaf(
                "PackingLineID GoodsDescription HarmonisedCode",
                WORDS + LONG_WORDS[-1:],
                0.5,
            ),
            self.coded("Commodity PackType")
            + self.coded("WeightUnit", ["KG", "LB", "T", "kg"], present=0.9),
            self.leaf("ContainerLink PackQty", INTEGERS),
            self.leaf("Weight Volume", AMOUNTS),
            self.leaf("RequiresTemperatureControl", FLAGS),
        )

    def container(self):
        return (
            self.leaf("ContainerJobID ContainerNumber Seal", ["C1"], 0.7),
            self.leaf("Link", INTEGERS),
            self.coded("ContainerType")
            + self.coded("WeightUnit", ["KG", "LB", "T"], present=0.9),
            self.leaf("TareWeight GrossWeight WeightCapacity", AMOUNTS),
            self.leaf("IsDamaged", FLAGS) + self.leaf("FCLWharfGateIn", TIMESTAMPS),
            self.notes(0.1) + self.many("Exception", self.exception, 0.1),
        )

    def collections(self, probability):
        messages = [
            f"<MessageNumber{self.pick(['', ' Type=\"\"', ' Type=\"T1\"'])}>"
            f"{self.pick(['007', '7', ' ', LONG_WORDS[1]])}</MessageNumber>"
            for _ in range(self.pick([0, 1, 3]))
        ]
        return (
            self.many("Date", self.date, 1.5 * probability),
            self.many("TransportLeg", self.leg, 1.5 * probability),
            self.many("Milestone", self.milestone, probability),
            self.many("Exception", self.exception, probability / 2),
            self.many("AdditionalReference", self.entry, probability),
            self.many("OrganizationAddress", self.address, probability / 2),
            self.node("MessageNumberCollection", *messages, present=probability),
            self.notes(probability / 2),
            self.costing(probability),
        )

    def consignment(self, depth):
        def make_sub_shipment():
            mode = (
                self.leaf("TransportMode", ["Sea"])
                if self.chance(0.5)
                else self.coded("TransportMode")
            )
            ports = self.coded("PortOfOrigin PortOfDestination", PORTS, "Name")
            header_fields = (
                self.leaf("WayBillNumber", ["W1", "W1", "W2", "w1"]),
                self.leaf("GoodsValue", AMOUNTS),
                self.coded("ServiceLevel"),
            )
            return mode, ports, *header_fields, *self.consignment(depth + 1)

        return (
            self.leaf("TotalWeight TotalVolume", AMOUNTS),
            self.leaf("TotalNoOfPacks ContainerCount", INTEGERS),
            self.many("PackingLine", self.packing_line, 0.4),
            self.many("Container", self.container, 0.4),
            (
                self.many("SubShipment", make_sub_shipment, 0.1 if depth else 0.75)
                if depth < 2
                else ""
            ),
            *self.collections(0.4),
        )

    def context(self, *sources):
        source_elements = [
            self.node(
                "DataSource",
                self.leaf("Type", [source_type], 1),
                self.leaf("Key", keys, 1),
                present=0.9,
            )
            for source_type, keys in sources
        ]
        company = (
            self.leaf("Code", ["A", "B", "NEW"]),
            self.leaf("Name", WORDS),
            self.coded("Country", COUNTRIES, "Name", 0.3),
        )
        return self.node(
            "DataContext",
            self.node("DataSourceCollection", *source_elements, present=1),
            self.node("Company", *company),
            self.coded("EventBranch EventDepartment EventUser", label="Name"),
            self.coded("EventType ActionPurpose"),
            self.leaf("EnterpriseID ServerID DataProvider", ["A", "B", "two  words"]),
            self.leaf("TriggerDate", TIMESTAMPS),
            self.many(
                "RecipientRole",
                lambda: (
                    self.leaf("Code", ["A", "R2"]),
                    self.leaf("Description", WORDS),
                ),
            ),
            present=0.97,
        )

    def shipment(self, present):
        sources = [
            ("ForwardingShipment", JOBS),
            ("ForwardingConsol", ["C1", "C2", "C9"]),
        ]
        emission = (
            self.leaf("CO2e", AMOUNTS),
            self.coded("CO2eUnit", ["KG", "T"]),
            self.coded("CO2eDescriptiveStatus"),
        )
        return self.node(
            "Shipment",
            self.context(*sources, *sources[: self.chance(0.1)]),
            self.coded(
                "PortOfLoading PortOfDischarge PlaceOfIssue EventBranchHomePort",
                PORTS,
                "Name",
            ),
            self.coded(
                "ContainerMode AWBServiceLevel ShipmentType PaymentMethod FreightRateCurrency"
            ),
            self.coded("TotalWeightUnit TotalVolumeUnit", ["KG", "M3"]),
            self.node("GreenhouseGasEmission", *emission),
            self.leaf("IsHazardous", FLAGS),
            *self.consignment(0),
            present=present,
        )

    def journal(self):
        def make_detail():
            accounts = (
                self.node(
                    f"{side}GLAccount", self.leaf("AccountCode", ["1300", "4100"])
                )
                for side in ("Debit", "Credit")
            )
            date_fields = self.leaf("PostingDate", TIMESTAMPS) + self.leaf(
                "PostingPeriod", ["202507", "202508"]
            )
            return (
                *accounts,
                self.leaf("PostingAmount", AMOUNTS),
                self.coded("PostingCurrency", ["EUR", "USD"]),
                date_fields,
            )

        return (
            self.leaf("Sequence", INTEGERS),
            self.coded("ChargeCode LocalCurrency", ["FRT", "EUR"]),
            self.node("GLAccount", self.leaf("AccountCode", ["4100"])),
            self.leaf("GLPostDate", TIMESTAMPS) + self.leaf("IsFinalCharge", FLAGS),
            self.leaf("LocalAmount LocalGSTVATAmount LocalTotalAmount", AMOUNTS),
            self.node(
                "VATTaxID",
                self.leaf("TaxCode", WORDS),
                self.leaf("TaxRate", AMOUNTS + ["100000"]),
            ),
            self.party("Organization", "Key") + self.job(0.2),
            self.many("PostingJournalDetail", make_detail, 0.7),
        )

    def job(self, present):
        return self.node(
            "Job",
            self.leaf("Type", ["ForwardingShipment", "Other"]),
            self.leaf("Key", JOBS),
            present=present,
        )

    def invoice(self):
        embedded_shipments = self.node(
            "ShipmentCollection", self.shipment(1), self.shipment(0.2), present=1
        )
        return self.node(
            "TransactionInfo",
            self.context(("AccountingInvoice", WORDS), ("Other", WORDS)),
            self.leaf("Number", NUMBERS, 0.95),
            self.leaf(
                "LocalTotal OutstandingAmount ExchangeRate LocalExVATAmount LocalVATAmount",
                AMOUNTS,
            ),
            self.leaf("TransactionDate DueDate PostDate", TIMESTAMPS),
            self.leaf("InvoiceTermDays", INTEGERS) + self.leaf("Ledger", WORDS),
            self.leaf("IsCancelled IsPrinted", FLAGS, 0.5),
            self.coded("Branch", label="Name")
            + self.coded("LocalCurrency", ["EUR", "USD"])
            + self.coded("ARAccountGroup"),
            self.node("BranchAddress", *self.address(), present=0.3),
            self.node("OrganizationAddress", *self.address()),
            self.job(0.7),
            self.many("PostingJournal", self.journal, 0.7),
            self.node("Routing", self.many("TransportLeg", self.leg), present=0.2),
            embedded_shipments if self.chance(0.4) else self.shipment(0.7),
            *self.collections(0.3),
            present=1,
            attributes=self.pick([""] * 20 + [' Action="Merge" xml:lang="es"']),
        )

    def content(self, family):
        root = "UniversalTransaction" if family == "AR" else "UniversalShipment"
        body = self.invoice() if family == "AR" else self.shipment(0.98)
        xml = f'<{root} xmlns="{NAMESPACE}" version="1.1">{body}</{root}>'
        if self.chance(0.12):
            wrong_root_xml = xml.replace(root, "UniversalEvent")
            return self.pick(
                [
                    None,
                    "",
                    " \n\u00a0",
                    xml[:-9],
                    xml + "<x/>",
                    "busy",
                    f"<!DOCTYPE {root}>{xml}",
                    wrong_root_xml,
                ]
            )
        prefixed_xml = re.sub("(</?)(?=[A-Z])", r"\1u:", xml).replace(
            "xmlns=", "xmlns:u="
        )
        xml_with_prolog = f'\ufeff<?xml version="1.0" encoding="utf-8"?>\n<!-- <!DOCTYPE no> -->{xml}\n'
        return self.pick(
            [xml, xml, xml_with_prolog, prefixed_xml, f"<{root}>{body}</{root}>"]
        )

    def inbox(self, num_files):
        files = {}
        for index in range(num_files):
            family, folder = self.pick(["AR", "AR", "CSL"]), self.pick(DAYS)
            file_date = self.pick([folder, folder, "20250706", "20250230"])
            file_time = self.pick(["0000", "0959", "2359", "2460"])
            name = f"AR_{index}_A_{file_date}{file_time}{self.pick(['00', '59.5', '07.12345', '60'])}.xml"
            name = (
                name
                if family == "AR"
                else f"CSL{index}_S_B_{file_date}_{file_time}.xml"
            )
            if self.chance(0.12):
                name = self.pick(
                    [
                        name.lower(),
                        name + ".tmp",
                        name.replace(".xml", " (1).xml"),
                        f"{name[:3]}logged.xml",
                    ]
                )
            landed_at = datetime.datetime.strptime(
                folder, "%Y%m%d"
            ) + datetime.timedelta(microseconds=self.pick([0, 0, 1, -1]))
            content = self.content(family)
            files[
                (
                    self.pick(["manual", "manual-2", "20250230"])
                    if self.chance(0.05)
                    else folder
                ),
                name,
            ] = (landed_at, content)
            if self.chance(0.12):
                files[self.pick(DAYS), name] = landed_at, self.pick(
                    [content, self.content(family)]
                )
        return [(name, folder, *rest) for (folder, name), rest in files.items()]


def _generate_stored_tables(seed):
    """Return column generators per table. Keys and names are unique; other values may be null or orphaned keys."""
    choice = random.Random(seed).choice
    dim_names = "currency company branch user department account_group service_level container_mode enterprise".split()
    members = [
        ("country", "XA"),
        ("country", "XB"),
        *(("port", code) for code in ("XAONE", "XBTWO", "ZZOLD", "XBIDLE", "P5")),
    ]
    members += [
        *(("unit", code) for code in ("KG", "LB", "T")),
        ("currency", "EUR"),
        *((n, c) for n in dim_names for c in "AB"),
    ]

    def nullable(dtype, *values):
        return dtype, lambda row_number: choice([*values, None])

    def required(dtype, *values):
        return dtype, lambda row_number: choice(values)

    def sequential_id(pattern):
        return pa.string(), pattern.format

    def code_fk(dim_name):
        dim_keys = [
            key for key, member in enumerate(members, 1) if member[0] == dim_name
        ]
        return nullable(pa.int64(), *dim_keys, *dim_keys, len(members) + 1)

    def parent_fk(num_parents, non_null_tenths):
        return pa.int64(), lambda row_number: (
            choice([1, 1, choice(range(1, num_parents + 3))])
            if choice(range(10)) < non_null_tenths
            else None
        )

    def repeat_spec(names, spec):
        return dict.fromkeys(names.split(), spec)

    pk, org_fk = (pa.int64(), int), parent_fk(6, 9)
    text = nullable(pa.string(), "", "Old", " old\ttext ")
    flag = nullable(pa.bool_(), True, False, False)
    amount = nullable(
        pa.decimal128(18, 4), *map(Decimal, ("0", "10", "10", "-10", "2.5001"))
    )
    rate = nullable(pa.decimal128(18, 6), Decimal("1.000001"))
    count = nullable(pa.int32(), 0, 1, 2, 3)
    date_key = nullable(
        pa.int32(),
        20240229,
        20240705,
        20241231,
        20250101,
        20250407,
        20250606,
        20250706,
        20250230,
        19000101,
    )
    time = nullable(pa.string(), "10:00:00")
    mode = nullable(pa.string(), "Sea", "SEA", "Air")
    parent_cols = {
        "shipment_key": parent_fk(8, 6),
        "sub_shipment_key": parent_fk(10, 3),
        "invoice_key": parent_fk(12, 2),
    }
    child_cols = parent_cols | {"doc_source": required(pa.string(), "AR", "CSL")}
    port_cols = repeat_spec("loading_port_key discharge_port_key", code_fk("port"))
    office_cols = {"company_key": code_fk("company"), "branch_key": code_fk("branch")}
    leg_events = [
        f"{basis}_{event}"
        for event in ("departure", "arrival")
        for basis in ("est", "act")
    ]

    def date_time_cols(*prefixes):
        return {
            f"{prefix}_{suffix}": spec
            for prefix in prefixes
            for suffix, spec in (("date_key", date_key), ("time", time))
        }

    return {
        ("dim_codes", len(members)): {"code_key": pk}
        | {
            name: (pa.string(), lambda n, i=i: members[n - 1][i])
            for i, name in enumerate(["dim_name", "code"])
        }
        | {"label": text, "code_type": text, "country_key": code_fk("country")},
        ("dim_organizations", 6): {"org_key": pk, "org_code": sequential_id("ORG{}")}
        | repeat_spec(
            "company_name gov_reg_num address_type address1 city postcode email phone",
            text,
        )
        | {"country_key": code_fk("country"), "port_key": code_fk("port")},
        ("dim_registrations", 14): {
            "registration_key": pk,
            "org_key": required(pa.int64(), *range(1, 9)),
        }
        | {
            "address_type": nullable(pa.string(), "Debtor", ""),
            "type_code": text,
            "country_code": text,
        }
        | {
            "reg_value": required(
                pa.string(), "R-11111", "r 11111", "N/A", "22222", "33333", "ñ4444"
            )
        },
        ("fact_invoices", 12): {
            "invoice_key": pk,
            "invoice_number": sequential_id("N{}"),
            **office_cols,
        }
        | {
            "account_group_key": code_fk("account_group"),
            **repeat_spec("local_currency_key os_currency_key", code_fk("currency")),
        }
        | {
            "org_key": org_fk,
            "job_type": nullable(
                pa.string(), "ForwardingShipment", "ForwardingShipment", "Other"
            ),
        }
        | {
            "job_number": nullable(pa.string(), "S1", "S2", "S20"),
            "transaction_type": text,
        }
        | {
            "transaction_date_key": date_key,
            "due_date_key": date_key,
            "term_days": count,
        }
        | repeat_spec("local_ex_vat local_vat local_total os_total outstanding", amount)
        | {"exchange_rate": rate, "is_cancelled": flag},
        ("fact_shipments", 8): {
            "shipment_key": pk,
            "shipment_ref": sequential_id("S{}"),
            "consol_job": nullable(pa.string(), "C1"),
        }
        | {
            **office_cols,
            "trigger_date_key": date_key,
            **port_cols,
            "service_level_key": code_fk("service_level"),
        }
        | {
            "container_mode_key": code_fk("container_mode"),
            **repeat_spec("weight_unit_key co2e_unit_key", code_fk("unit")),
        }
        | {
            "total_weight": amount,
            "total_volume": rate,
            "co2e": amount,
            "container_count": count,
            "is_hazardous": flag,
        },
        ("fact_sub_shipments", 10): {
            "sub_shipment_key": pk,
            "shipment_key": nullable(pa.int64(), 1, 3, 5, 6, 7, 7, 8, 9),
        }
        | {
            "waybill_number": nullable(pa.string(), "W1", "W1", "W2", ""),
            "transport_mode": mode,
        }
        | repeat_spec("origin_port_key destination_port_key", code_fk("port"))
        | {"goods_value": amount, "total_weight": amount, "pack_count": count},
        ("fact_charge_lines", 300): {
            "charge_line_key": pk,
            **child_cols,
            "display_sequence": required(pa.int32(), 0, 1, 2),
        }
        | {
            "charge_code": nullable(pa.string(), "FRT", "DOC", ""),
            "description": text,
            "company_key": code_fk("company"),
        }
        | {
            "creditor_org_key": org_fk,
            "debtor_org_key": org_fk,
            "cost_local_amount": amount,
            "sell_local_amount": amount,
        }
        | {
            "sell_currency_key": code_fk("currency"),
            "sell_is_posted": flag,
            "posted_number": text,
        }
        | repeat_spec("sell_date_key sell_due_date_key paid_date_key", date_key),
        ("fact_transport_legs", 200): {
            "leg_key": pk,
            **parent_cols,
            "doc_source": nullable(pa.string(), "AR", "AR", "CSL"),
        }
        | {
            "leg_order": count,
            **port_cols,
            "transport_mode": mode,
            "vessel_name": text,
            "voyage_no": text,
        }
        | {"carrier_org_key": org_fk, **date_time_cols(*leg_events)},
        ("fact_milestones", 200): {
            "milestone_key": pk,
            **child_cols,
            "event_code": nullable(pa.string(), "DEP", "ARV"),
        }
        | {"seq_no": count, **date_time_cols("estimated", "actual")},
        ("file_log", 2): {
            "file_name": (
                pa.string(),
                lambda n: ("AR_logged.xml", "CSLlogged.xml")[n - 1],
            )
        }
        | {
            "doc_source": child_cols["doc_source"],
            "file_date_key": date_key,
            "file_time": time,
        }
        | {"loaded_at": required(pa.timestamp("us"), datetime.datetime(2025, 7, 1))},
    }


def write_inbox(path: Path, files) -> None:
    """Write (file_name, folder, landed_at, content) tuples to a Parquet file."""
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "folder": pa.string(),
            "landed_at": pa.timestamp("us"),
            "content": pa.string(),
        }
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, file)) for file in files], schema),
        path,
    )


def write_data_folder(
    output_dir: Path, seed: int = 1, files: int = 130, stored: bool = True
) -> str:
    write_inbox(
        output_dir / "inbox_files.parquet", DocumentGenerator(seed).inbox(files)
    )
    for (table_name, num_rows), columns in _generate_stored_tables(seed).items():
        rows = [
            {column: generate(row_number) for column, (_, generate) in columns.items()}
            for row_number in range(1, num_rows * stored + 1)
        ]
        if table_name in ("fact_transport_legs", "fact_milestones"):
            rows += [
                row | {next(iter(row)): num_rows + offset}
                for offset, row in enumerate(rows[:5], 1)
            ]
        schema = pa.schema({column: dtype for column, (dtype, _) in columns.items()})
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)
