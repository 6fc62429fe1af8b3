"""Length and type constraints that document values must satisfy to fit their target columns."""

# Declared column lengths in UTF-16 code units, keyed by parent and child element.
TEXT_LIMITS = {
    "OrganizationAddress/OrganizationCode": 50,
    "OrganizationAddress/CompanyName": 200,
    "OrganizationAddress/Address1": 200,
    "SubShipment/WayBillNumber": 100,
    "ChargeLine/Description": 500,
    "ChargeLine/SellInvoiceType": 10,
    "PackingLine/GoodsDescription": 1000,
    "MessageNumberCollection/MessageNumber": 200,
}

# Elements that must contain a valid amount wherever they occur.
AMOUNTS = (
    "LocalTotal",
    "OSTotal",
    "OutstandingAmount",
    "CostLocalAmount",
    "SellLocalAmount",
    "PostingAmount",
    "TotalWeight",
)

# Elements that must contain a valid calendar date wherever they occur.
DATES = (
    "TransactionDate",
    "PostDate",
    "DueDate",
    "EstimatedDate",
    "ActualDate",
    "EstimatedArrival",
    "ActualArrival",
)

# The length limits as type declarations. Addresses are stored with whitespace collapsed, so are measured that way.
TEXT_TYPES = {
    field: f"{'clean' if field.startswith('OrganizationAddress/') else 'text'}({limit})"
    for field, limit in TEXT_LIMITS.items()
}
