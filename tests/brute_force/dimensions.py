from tests.brute_force.terms import NEW_KEY, clean, find, deduplicate, members, squeeze

CODE_DIMENSIONS = {
    "Country": "country",
    "Department": "department",
    "EventDepartment": "department",
    "EventUser": "user",
    "OperationsStaff": "user",
    "EventType": "event_type",
    "ActionPurpose": "action_purpose",
    "RecipientRole": "recipient_role",
    "ARAccountGroup": "account_group",
    "ScreeningStatus": "screening_status",
    "PaymentMethod": "payment_method",
    "ContainerMode": "container_mode",
    "CO2eDescriptiveStatus": "co2e_status",
}

TYPED_DIMENSIONS = {
    "AWBServiceLevel": ("service_level", "AWB"),
    "GatewayServiceLevel": ("service_level", "Gateway"),
    "ShipmentType": ("service_level", "ShipmentType"),
    "ReleaseType": ("service_level", "ReleaseType"),
    "ServiceLevel": ("service_level", "Service"),
    "CO2eUnit": ("unit", "CO2e"),
    "TotalVolumeUnit": ("unit", "Volume"),
    "VolumeUnit": ("unit", "Volume"),
    "TotalWeightUnit": ("unit", "Weight"),
    "WeightUnit": ("unit", "Weight"),
    "TotalNoOfPacksPackageType": ("unit", "Packs"),
    "PackType": ("unit", "Packs"),
    "LengthUnit": ("unit", "Length"),
}

ROLES = {
    "port": "PlaceOfDelivery PlaceOfIssue PlaceOfReceipt PortFirstForeign PortLastForeign PortOfDischarge"
    " PortOfFirstArrival PortOfLoading EventBranchHomePort",
    "service_level": "AWBServiceLevel GatewayServiceLevel ShipmentType ReleaseType",
    "unit": "TotalVolumeUnit TotalWeightUnit TotalNoOfPacksPackageType",
    "currency": "FreightRateCurrency",
}


def _find_coded_elements(data):
    return [
        (d, e, code)
        for d in data.documents()
        for e in d.root.iter()
        if (code := clean(e, "Code"))
    ]


def _stored(data, *names):
    return [row for row in data.dim_codes if row.dim_name in names]


def merge_code_dimensions(data):
    rows = {
        (r.dim_name, r.code): [r.label, False, r.code_key]
        for r in _stored(data, "currency", *CODE_DIMENSIONS.values())
    }
    for _, element, code in _find_coded_elements(data):
        if dim_name := (
            "currency"
            if element.tag.endswith("Currency")
            else CODE_DIMENSIONS.get(element.tag)
        ):
            label = clean(
                element,
                (
                    "Name"
                    if dim_name in ("country", "department", "user")
                    else "Description"
                ),
            )
            rows.setdefault((dim_name, code), [None, True, NEW_KEY])[0] = label or code
    return [(*key, *row) for key, row in rows.items()]


def merge_typed_dimensions(data):
    rows = {
        (r.dim_name, r.code): [r.label, r.code_type, r.code_key]
        for r in _stored(data, "service_level", "unit")
    }
    for _, element, code in _find_coded_elements(data):
        if element.tag in TYPED_DIMENSIONS:
            dim_name, code_type = TYPED_DIMENSIONS[element.tag]
            rows.setdefault((dim_name, code), [None, None, NEW_KEY])[:2] = (
                clean(element, "Description") or code,
                code_type,
            )
    return [(*key, *row) for key, row in rows.items()]


def merge_ports(data):
    countries = {
        code
        for dim_name, code, *_ in merge_code_dimensions(data)
        if dim_name == "country"
    }
    rows = {
        r.code: [r.label, data.code(r.country_key), r.code_key]
        for r in _stored(data, "port")
    }
    for _, element, code in _find_coded_elements(data):
        if (
            element.tag.startswith(("Port", "PlaceOf"))
            or element.tag == "EventBranchHomePort"
        ):
            row = rows.setdefault(code, [None, None, NEW_KEY])
            row[0] = clean(element, "Name") or code
            if len(code) >= 2 and code[:2].upper() in countries:
                row[1] = code[:2].upper()
    return [(code, *row) for code, row in rows.items()]


def merge_companies(data):
    rows = {
        r.code: [r.label, data.code(r.country_key), 0, r.code_key]
        for r in _stored(data, "company")
    }
    for document in data.documents():
        company = find(document.context, "Company")
        if code := clean(company, "Code"):
            row = rows.setdefault(code, [None, None, 0, NEW_KEY])
            row[:3] = (
                clean(company, "Name") or code,
                clean(company, "Country/Code") or row[1],
                row[2] + 1,
            )
    return [(code, *row) for code, row in rows.items()]


def merge_branches(data):
    rows = {
        r.code: [r.label, None, None, data.code(r.country_key), None, None]
        for r in _stored(data, "branch")
    }
    for document, element, code in _find_coded_elements(data):
        is_shipment_branch = not document.is_invoice and element is find(
            document.context, "EventBranch"
        )
        if element.tag in ("Branch", "HomeBranch") or is_shipment_branch:
            rows.setdefault(code, [None] * 6)[0] = clean(element, "Name") or code
    for document in data.documents("AR"):
        code, address = clean(document.header("Branch"), "Code"), document.header(
            "BranchAddress"
        )
        if code and address is not None:
            rows[code][1:3] = (
                clean(address, "Address1") or "",
                clean(address, "City") or "",
            )
            for index, tag in enumerate(("Country", "Port", "ScreeningStatus"), 3):
                rows[code][index] = clean(address, f"{tag}/Code") or rows[code][index]
    return [(code, *row) for code, row in rows.items()]


def merge_organizations(data):
    rows = {
        r.org_code: [
            r.org_key,
            r.company_name,
            data.code(r.country_key),
            data.code(r.port_key),
        ]
        + [r.address_type, r.address1, r.city, r.email, r.gov_reg_num]
        for r in data.dim_organizations
    }
    for document in data.documents():
        for org in document.all(
            "OrganizationAddress", "Carrier", "Creditor", "Debtor", "Organization"
        ):
            if code := clean(org, "OrganizationCode") or clean(org, "Key"):
                row = rows.setdefault(code, [NEW_KEY] + [None] * 8)
                row[1] = clean(org, "CompanyName") or code
                row[2:4] = (
                    clean(org, "Country/Code") or row[2],
                    clean(org, "Port/Code") or row[3],
                )
                if document.is_invoice and org.tag == "OrganizationAddress":
                    row[4:8] = (
                        clean(org, tag) or ""
                        for tag in ("AddressType", "Address1", "City", "Email")
                    )
                    if any(
                        clean(org, f"GovRegNum{suffix}")
                        for suffix in ("", "Type/Code", "Type/Description")
                    ):
                        row[8] = clean(org, "GovRegNum")
    return [(code, *row) for code, row in rows.items()]


def merge_registration_numbers(data):
    rows = [
        (
            data.org(r.org_key),
            r.address_type,
            r.reg_value,
            r.type_code,
            r.country_code,
            False,
        )
        for r in data.dim_registrations
        if data.org(r.org_key) is not None
    ]
    for document in data.documents("AR"):
        for address in document.all("OrganizationAddress"):
            for entry in members(address, "RegistrationNumber"):
                key = (
                    clean(address, "OrganizationCode"),
                    clean(address, "AddressType"),
                    clean(entry, "Value"),
                )
                if key[0] and key[2]:
                    rows.append(
                        (
                            *key,
                            clean(entry, "Type/Code") or "",
                            clean(entry, "CountryOfIssue/Code") or "",
                            True,
                        )
                    )
    return deduplicate(rows, lambda row: row[:3])


def register_jobs_and_systems(data):
    existing_keys = {(r.dim_name, "", r.code) for r in data.dim_codes}
    existing_keys |= {("job", r.job_type, r.job_number) for r in data.fact_invoices}
    existing_keys |= {
        ("job", "ForwardingConsol", r.consol_job) for r in data.fact_shipments
    }
    existing_keys |= {
        ("job", "ForwardingShipment", r.shipment_ref) for r in data.fact_shipments
    }
    system_paths = {
        "enterprise": "EnterpriseID",
        "server": "ServerID",
        "data_provider": "DataProvider",
    }
    rows = []
    for d in data.documents():
        jobs = [
            (clean(job, "Type"), clean(job, "Key"))
            for job in d.all("Job")
            if d.is_invoice
        ]
        jobs += [
            ("ForwardingShipment", squeeze(d.job)),
            ("ForwardingConsol", squeeze(d.consol)),
        ]
        incoming_keys = [("job", *job) for job in jobs if job[0]]
        incoming_keys += [
            (dim_name, "", clean(d.context, path))
            for dim_name, path in system_paths.items()
        ]
        rows += [
            (*key, *d.place)
            for key in incoming_keys
            if key[2] and key not in existing_keys
        ]
    return deduplicate(rows, lambda row: row[:3])


def assign_surrogate_keys(data):
    rows = []
    for entity, key_attr in (("invoice", "number"), ("shipment", "ref")):
        key_map = {
            natural_key: key for key, natural_key in data.names[f"{entity}_key"].items()
        }
        new_natural_keys = dict.fromkeys(
            natural_key
            for d in data.documents()
            if (natural_key := getattr(d, key_attr)) and natural_key not in key_map
        )
        rows += [
            (entity, natural_key, key, False) for natural_key, key in key_map.items()
        ]
        rows += [
            (entity, natural_key, key, True)
            for key, natural_key in enumerate(
                new_natural_keys, max(key_map.values(), default=0) + 1
            )
        ]
    return rows


def resolve_role_keys(data):
    code_lookup = {(r.dim_name, r.code): (r.code_key, r.label) for r in data.dim_codes}
    return [
        (d.ref, role, dim_name, code, *code_lookup.get((dim_name, code), (None, None)))
        for d in data.last("CSL")
        for dim_name, roles in ROLES.items()
        for role in roles.split()
        if (code := clean(d.shipment, f"{role}/Code"))
    ]
