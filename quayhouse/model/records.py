"""Mappings from XML elements to columns. The quoted names are element paths in the two XML formats."""

from quayhouse.functions import dates, freight, values
from quayhouse.model.fields import (
    BIGINT,
    INT,
    STRING,
    Field,
    Record,
    address_lines,
    affirmed_flags,
    amounts,
    clean_texts,
    coded,
    days,
    integers,
    integers_or_zero,
    key_of,
    keys,
    measures,
    timestamp_fields,
    percentages,
    present_flags,
    rates,
    strict_flags,
    texts,
    token_flags,
    true_flags,
)
from quayhouse.sources.xml_reader import NormalizedPath

_JOB = ("Job/Type", "Job/Key")
_JOB_KEY = Field(
    "job_key",
    BIGINT,
    _JOB,
    lambda *exprs: key_of("job", freight.job_code(*exprs)),
    "job",
)

# The DataContext fields that every child fact inherits.
CHILD_CONTEXT = Record(
    coded("company", "Company"),
    coded("department", department="EventDepartment"),
    coded("user", user="EventUser"),
    keys("data_provider", data_provider="DataProvider"),
)

CONTEXT_KEYS = Record(
    CHILD_CONTEXT,
    coded("event_type", "EventType"),
    coded("action_purpose", "ActionPurpose"),
    keys("enterprise", enterprise="EnterpriseID"),
    keys("server", server="ServerID"),
)

# Entities referenced only by the context record.
CONTEXT_ONLY_ENTITIES = CONTEXT_KEYS.entities - {"department", "user"}

TRIGGER = Record(
    timestamp_fields(trigger="TriggerDate"),
    integers("TriggerCount"),
    texts(
        "TriggerDescription",
        "TriggerType",
        "EventReference",
        event_timestamp="Timestamp",
    ),
)

CONTEXT = Record(CONTEXT_KEYS, TRIGGER)

INVOICE = Record(
    coded("branch", "Branch"),
    coded("account_group", account_group="ARAccountGroup"),
    coded("currency", "LocalCurrency", "OSCurrency"),
    [_JOB_KEY],
    texts("Job/Type"),
    [Field("job_number", STRING, _JOB, freight.job_number)],
    days(transaction="TransactionDate", post="PostDate", due="DueDate"),
    integers("NumberOfSupportingDocuments", term_days="InvoiceTermDays"),
    amounts("LocalTotal", local_ex_vat="LocalExVATAmount", local_vat="LocalVATAmount"),
    amounts("OSTotal", os_ex_vat="OSExGSTVATAmount", os_vat="OSGSTVATAmount"),
    amounts(
        "LocalTaxTransactionsAmount",
        "OSTaxTransactionsAmount",
        outstanding="OutstandingAmount",
    ),
    rates("ExchangeRate"),
    token_flags("IsCancelled", "IsCreatedByMatchingProcess", "IsPrinted"),
    texts(
        "AgreedPaymentMethod",
        "Category",
        "CheckDrawer",
        "CheckNumberOrPaymentRef",
        "ComplianceSubType",
    ),
    texts(
        "CreateTime",
        "CreateUser",
        "DrawerBank",
        "DrawerBranch",
        "InvoiceTerm",
        "JobInvoiceNumber",
        "Ledger",
    ),
    texts(
        "PlaceOfIssue",
        "ReceiptOrDirectDebitNumber",
        "RequisitionStatus",
        "TransactionReference",
        "TransactionType",
    ),
)

# Fields shared by Shipment and SubShipment.
_CONSIGNMENT = Record(
    coded("port", loading_port="PortOfLoading", discharge_port="PortOfDischarge"),
    coded(
        "port", first_arrival_port="PortOfFirstArrival", home_port="EventBranchHomePort"
    ),
    coded("service_level", "ReleaseType", "ShipmentType"),
    coded("container_mode", "ContainerMode"),
    coded("currency", "FreightRateCurrency"),
    coded("unit", volume_unit="TotalVolumeUnit", weight_unit="TotalWeightUnit"),
    coded(
        "unit",
        pack_unit="TotalNoOfPacksPackageType",
        co2e_unit="GreenhouseGasEmission/CO2eUnit",
    ),
    integers("ContainerCount", "OuterPacks", pack_count="TotalNoOfPacks"),
    amounts("DocumentedChargeable", "DocumentedWeight", "FreightRate", "TotalWeight"),
    amounts(co2e="GreenhouseGasEmission/CO2e"),
    rates("DocumentedVolume", "TotalVolume"),
)

SHIPMENT = Record(
    _CONSIGNMENT,
    coded(
        "port",
        "PlaceOfDelivery",
        "PlaceOfIssue",
        "PlaceOfReceipt",
        "PortFirstForeign",
        "PortLastForeign",
    ),
    coded("service_level", "GatewayServiceLevel", service_level="AWBServiceLevel"),
    coded("screening_status", "ScreeningStatus"),
    coded("payment_method", "PaymentMethod"),
    coded("co2e_status", co2e_status="GreenhouseGasEmission/CO2eDescriptiveStatus"),
    integers("NoCopyBills", "NoOriginalBills"),
    amounts("ChargeableRate", "ManifestedChargeable", "ManifestedWeight"),
    amounts("TotalPreallocatedChargeable", "TotalPreallocatedWeight"),
    rates("ManifestedVolume", "TotalPreallocatedVolume"),
    measures(
        "MaximumAllowablePackageHeight",
        "MaximumAllowablePackageLength",
        "MaximumAllowablePackageWidth",
    ),
    present_flags(
        "IsCFSRegistered",
        "IsDirectBooking",
        "IsForwardRegistered",
        "IsHazardous",
        "IsNeutralMaster",
    ),
    present_flags("RequiresTemperatureControl"),
)

SUB_SHIPMENT = Record(
    texts(
        "LloydsIMO",
        "VesselName",
        waybill_number="WayBillNumber",
        voyage_no="VoyageFlightNo",
    ),
    texts(
        waybill_type_code="WayBillType/Code",
        waybill_type_description="WayBillType/Description",
    ),
    [
        Field(
            "transport_mode",
            STRING,
            ("TransportMode/Description", "TransportMode"),
            values.first_given,
        )
    ],
    _CONSIGNMENT,
    coded("port", origin_port="PortOfOrigin", destination_port="PortOfDestination"),
    coded("service_level", "ServiceLevel"),
    coded("currency", "GoodsValueCurrency", "InsuranceValueCurrency"),
    amounts("ActualChargeable", "GoodsValue", "InsuranceValue"),
    strict_flags(
        "IsBooking",
        "IsCancelled",
        "IsCFSRegistered",
        "IsDirectBooking",
        "IsForwardRegistered",
    ),
    strict_flags("IsHighRisk", "IsNeutralMaster", "IsShipping", "IsSplitShipment"),
)

TRANSPORT_LEG = Record(
    integers("LegOrder"),
    coded("port", loading_port="PortOfLoading", discharge_port="PortOfDischarge"),
    texts(
        "TransportMode",
        "VesselName",
        "VesselLloydsIMO",
        "CarrierBookingReference",
        voyage_no="VoyageFlightNo",
    ),
    texts("BookingStatus/Code", "BookingStatus/Description"),
    keys(
        "organization",
        carrier_org="Carrier/OrganizationCode",
        creditor_org="Creditor/OrganizationCode",
    ),
    timestamp_fields(
        sched_departure="ScheduledDeparture",
        est_departure="EstimatedDeparture",
        act_departure="ActualDeparture",
    ),
    timestamp_fields(
        sched_arrival="ScheduledArrival",
        est_arrival="EstimatedArrival",
        act_arrival="ActualArrival",
    ),
)

CHARGE_LINE = Record(
    integers_or_zero("DisplaySequence"),
    texts("ChargeCode/Description", "Description", charge_code="ChargeCode/Code"),
    texts("ChargeCodeGroup/Code", "ChargeCodeGroup/Description"),
    coded("branch", "Branch"),
    coded("department", "Department"),
    keys("organization", creditor_org="Creditor/Key", debtor_org="Debtor/Key"),
    coded("currency", cost_currency="CostOSCurrency", sell_currency="SellOSCurrency"),
    amounts("CostLocalAmount", "CostOSAmount", "SellLocalAmount", "SellOSAmount"),
    amounts(cost_os_vat="CostOSGSTVATAmount", sell_os_vat="SellOSGSTVATAmount"),
    rates("CostExchangeRate", "SellExchangeRate"),
    strict_flags("CostIsPosted", "SellIsPosted"),
    texts(
        "CostAPInvoiceNumber", "SupplierReference", "SellInvoiceType", "SellReference"
    ),
    texts(
        sell_tax_code="SellGSTVATID/TaxCode",
        sell_tax_description="SellGSTVATID/Description",
    ),
    timestamp_fields(cost_invoice="CostInvoiceDate", cost_due="CostDueDate"),
    texts(
        posted_number="SellPostedTransaction/Number",
        posted_type="SellPostedTransaction/TransactionType",
    ),
    timestamp_fields(
        sell="SellPostedTransaction/TransactionDate",
        sell_due="SellPostedTransaction/DueDate",
    ),
    timestamp_fields(paid="SellPostedTransaction/FullyPaidDate"),
    amounts(sell_outstanding="SellPostedTransaction/OutstandingAmount"),
)

COSTING_ATTRIBUTES = Record(
    coded("branch", "Branch", "HomeBranch"),
    coded("department", "Department"),
    coded("user", "OperationsStaff"),
    coded("currency", "Currency"),
    texts("ClientContractNumber"),
)

COSTING_MEASURES = Record(
    amounts("TotalAccrual", "TotalCost", "TotalJobProfit", "TotalRevenue", "TotalWIP"),
    amounts(
        "AccrualRecognized", "AccrualNotRecognized", "WIPRecognized", "WIPNotRecognized"
    ),
    amounts("AgentRevenue", "LocalClientRevenue", "OtherDebtorRevenue"),
)

JOB_COSTING = Record(COSTING_ATTRIBUTES, COSTING_MEASURES)

_EVENT_DATETIME_PATHS = ("DateTime", "Value")

EVENT_DATE = Record(
    [
        Field(
            "type_code",
            STRING,
            ("Type", "Type/Code", "Type/Description"),
            freight.type_code,
        ),
        Field(
            "date_key",
            INT,
            _EVENT_DATETIME_PATHS,
            lambda *exprs: dates.date_key(dates.effective_timestamp(*exprs)),
        ),
        Field(
            "time_text",
            STRING,
            _EVENT_DATETIME_PATHS,
            lambda *exprs: dates.time_text(dates.effective_timestamp(*exprs)),
        ),
    ],
    texts(
        "Type/Description", "TimeZone", date_time_text="DateTime", value_text="Value"
    ),
    token_flags("IsEstimate"),
)

MILESTONE = Record(
    texts("EventCode", "Description", "ConditionReference", "ConditionType"),
    integers(seq_no="Sequence"),
    timestamp_fields(estimated="EstimatedDate", actual="ActualDate"),
)

EXCEPTION = Record(
    texts(
        "ExceptionID",
        "Category",
        "Code",
        "Description",
        "Notes",
        "Severity",
        "Status",
        "Type",
    ),
    texts("Location/Code", "Location/Name", "Staff/Code", "Staff/Name"),
    true_flags("IsResolved"),
    affirmed_flags("Actioned"),
    integers("DurationHours"),
    timestamp_fields(
        event="Date",
        raised="RaisedDate",
        actioned="ActionedDate",
        resolved="ResolvedDate",
    ),
)

NOTE = Record(
    texts(
        "Description",
        "NoteText",
        context_code="NoteContext/Code",
        context_description="NoteContext/Description",
    ),
    texts("Visibility/Code", "Visibility/Description"),
    present_flags(is_custom="IsCustomDescription"),
    texts(collection_content="../@Content"),
)

MESSAGE_NUMBER = Record(texts(message_type="@Type", message_value="_text"))

ADDITIONAL_REFERENCE = Record(
    texts("Type/Code", "Type/Description"),
    texts("ReferenceNumber", "ContextInformation", country_code="CountryOfIssue/Code"),
    timestamp_fields(issue="IssueDate"),
)

PACKING_LINE = Record(
    texts(
        "ContainerNumber",
        "CountryOfOrigin/Code",
        "HarmonisedCode",
        "MarksAndNos",
        line_id="PackingLineID",
    ),
    texts(
        "DetailedDescription",
        "GoodsDescription",
        "Commodity/Code",
        "Commodity/Description",
    ),
    texts("ReferenceNumber", "ExportReferenceNumber", "ImportReferenceNumber"),
    integers(
        "ContainerLink",
        "ContainerPackingOrder",
        "EndItemNo",
        "ItemNo",
        "Link",
        "PackQty",
    ),
    coded("unit", "PackType", "LengthUnit", "VolumeUnit", "WeightUnit"),
    measures("Height", "Length", "Volume", "Weight", "Width", "LoadingMeters"),
    amounts("LinePrice"),
    present_flags(needs_temperature_control="RequiresTemperatureControl"),
    texts("OutturnComment", cfs_status_code="LastKnownCFSStatus/Code"),
    timestamp_fields(cfs_status="LastKnownCFSStatusDate"),
    integers("OutturnQty", "OutturnDamagedQty", "OutturnPillagedQty"),
    measures(
        "OutturnedHeight",
        "OutturnedLength",
        "OutturnedVolume",
        "OutturnedWeight",
        "OutturnedWidth",
    ),
)

CONTAINER = Record(
    texts("ContainerJobID", "ContainerNumber", "DeliveryMode", "StowagePosition"),
    integers("Link", "ContainerCount", "HumidityPercent"),
    texts(type_code="ContainerType/Code", type_description="ContainerType/Description"),
    texts(type_iso_code="ContainerType/ISOCode"),
    texts(
        category_code="ContainerType/Category/Code",
        category_description="ContainerType/Category/Description",
    ),
    texts(
        load_mode_code="FCL_LCL_AIR/Code",
        load_mode_description="FCL_LCL_AIR/Description",
    ),
    texts("Seal", "SecondSeal", "ThirdSeal"),
    texts("SealPartyType/Code", "SecondSealPartyType/Code", "ThirdSealPartyType/Code"),
    coded("unit", "LengthUnit", "VolumeUnit", "WeightUnit"),
    measures(
        "TotalHeight", "TotalLength", "TotalWidth", "VolumeCapacity", "WeightCapacity"
    ),
    measures("DunnageWeight", "GoodsWeight", "GrossWeight", "TareWeight"),
    measures(
        "OverhangBack",
        "OverhangFront",
        "OverhangHeight",
        "OverhangLeft",
        "OverhangRight",
    ),
    measures("AirVentFlow"),
    texts("AirVentFlowRateUnit/Code"),
    true_flags(
        "IsCFSRegistered",
        "IsControlledAtmosphere",
        "IsDamaged",
        "IsEmptyContainer",
        "IsSealOk",
    ),
    true_flags(
        "IsShipperOwned",
        "ArrivalPickupByRail",
        "DepartureDeliveryByRail",
        "NonOperatingReefer",
    ),
    timestamp_fields(
        pack="PackDate",
        departure_slot="DepartureSlotDateTime",
        arrival_slot="ArrivalSlotDateTime",
    ),
    timestamp_fields(
        gate_in="FCLWharfGateIn",
        gate_out="FCLWharfGateOut",
        storage_start="FCLStorageCommences",
    ),
    timestamp_fields(unpack="LCLUnpack", empty_return="EmptyReadyForReturn"),
)

POSTING_JOURNAL = Record(
    integers(seq_no="Sequence"),
    coded("branch", "Branch"),
    coded("department", "Department"),
    coded("currency", "ChargeCurrency", "LocalCurrency", "OSCurrency"),
    keys("organization", org="Organization/Key"),
    [_JOB_KEY],
    texts("ChargeCode/Description", "Description", charge_code="ChargeCode/Code"),
    texts(
        charge_type_code="ChargeCode/ChargeType/Code",
        charge_type_description="ChargeCode/ChargeType/Description",
    ),
    texts(
        charge_class_code="ChargeCode/Class/Code",
        charge_class_description="ChargeCode/Class/Description",
    ),
    texts("GLAccount/Description", gl_account="GLAccount/AccountCode"),
    texts("RevenueRecognitionType", "TransactionCategory", "TransactionType"),
    timestamp_fields(gl_post="GLPostDate", job_recognition="JobRecognitionDate"),
    amounts(
        local_amount="LocalAmount",
        local_vat="LocalGSTVATAmount",
        local_total="LocalTotalAmount",
    ),
    amounts(os_amount="OSAmount", os_vat="OSGSTVATAmount", os_total="OSTotalAmount"),
    amounts("ChargeTotalAmount", "ChargeTotalExVATAmount"),
    rates("ChargeExchangeRate"),
    texts(
        tax_code="VATTaxID/TaxCode",
        tax_description="VATTaxID/Description",
        tax_type_code="VATTaxID/TaxType/Code",
    ),
    percentages(tax_rate="VATTaxID/TaxRate"),
    days(tax="TaxDate"),
    strict_flags("IsFinalCharge"),
)

POSTING_DETAIL = Record(
    texts(
        debit_account="DebitGLAccount/AccountCode",
        debit_description="DebitGLAccount/Description",
    ),
    texts(
        credit_account="CreditGLAccount/AccountCode",
        credit_description="CreditGLAccount/Description",
    ),
    amounts(amount="PostingAmount"),
    coded("currency", currency="PostingCurrency"),
    timestamp_fields(posting="PostingDate"),
    texts("PostingPeriod"),
)

ADDRESS = Record(
    address_lines(
        "AddressType", "Address1", "Address2", "AddressOverride", "AddressShortCode"
    ),
    address_lines("City", "State", "Postcode", "Email", "Fax", "Phone"),
)

LOCATION = Record(coded("country", "Country"), coded("port", "Port"))

SCREENING = Record(coded("screening_status", "ScreeningStatus"))

GOVERNMENT_NUMBER = Record(
    clean_texts("GovRegNum", "GovRegNumType/Code", "GovRegNumType/Description")
)

_PARTY_CODE = (NormalizedPath("OrganizationCode"), NormalizedPath("Key"))

PARTY = Record(
    [
        Field("org_code", STRING, _PARTY_CODE, values.first_given),
        Field(
            "company_name",
            STRING,
            (NormalizedPath("CompanyName"), *_PARTY_CODE),
            values.first_given,
        ),
    ]
)

REGISTRATION = Record(
    address_lines("Type/Code", "Type/Description"),
    address_lines(
        country_code="CountryOfIssue/Code", country_name="CountryOfIssue/Name"
    ),
    clean_texts(reg_value="Value"),
)
