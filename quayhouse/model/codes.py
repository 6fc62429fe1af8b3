"""The twenty code dimensions and the XML elements that reference their members."""

import re
from collections.abc import Collection
from dataclasses import dataclass, field

from quayhouse.functions.values import first_given, one_of
from quayhouse.model.records import ADDRESS, LOCATION, SCREENING


@dataclass(frozen=True)
class CodeDimension:
    """A dimension whose members each have a code and a label.

    A mention is an element that references a member through its Code child. It can be one of `elements`
    or any element matching `pattern`, at any depth, or a DataContext child listed in `in_context`.
    `roles` maps additional element names to the `code_type` they set on the member.
    """

    name: str
    label: str = "Description"
    elements: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)
    pattern: str | None = None
    in_context: tuple[str, ...] = ()
    attributes: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            "code_key",
            "code",
            "label",
            *(["code_type"] if self.roles else []),
            *self.attributes,
        )


# Insert-only dimensions whose code is the plain text of a DataContext child.
SYSTEMS = {
    "enterprise": "EnterpriseID",
    "server": "ServerID",
    "data_provider": "DataProvider",
}

CODE_DIMENSIONS = {
    dimension.name: dimension
    for dimension in (
        CodeDimension("country", "Name", ("Country",)),
        CodeDimension("currency", pattern=".*Currency"),
        CodeDimension(
            "port",
            "Name",
            ("EventBranchHomePort",),
            pattern="(?:Port|PlaceOf).*",
            attributes=("country_key",),
        ),
        CodeDimension(
            "company", "Name", in_context=("Company",), attributes=("country_key",)
        ),
        CodeDimension(
            "branch",
            "Name",
            ("Branch", "HomeBranch"),
            in_context=("EventBranch",),
            attributes=ADDRESS.names + LOCATION.names + SCREENING.names,
        ),
        CodeDimension("user", "Name", ("EventUser", "OperationsStaff")),
        CodeDimension("department", "Name", ("Department", "EventDepartment")),
        CodeDimension("event_type", elements=("EventType",)),
        CodeDimension("action_purpose", elements=("ActionPurpose",)),
        CodeDimension("recipient_role", elements=("RecipientRole",)),
        CodeDimension("account_group", roles={"ARAccountGroup": "AR"}),
        CodeDimension("screening_status", elements=("ScreeningStatus",)),
        CodeDimension(
            "service_level",
            roles={
                "AWBServiceLevel": "AWB",
                "GatewayServiceLevel": "Gateway",
                "ShipmentType": "ShipmentType",
                "ReleaseType": "ReleaseType",
                "ServiceLevel": "Service",
            },
        ),
        CodeDimension("container_mode", elements=("ContainerMode",)),
        CodeDimension("payment_method", elements=("PaymentMethod",)),
        CodeDimension(
            "unit",
            roles={
                "CO2eUnit": "CO2e",
                "TotalVolumeUnit": "Volume",
                "VolumeUnit": "Volume",
                "TotalWeightUnit": "Weight",
                "WeightUnit": "Weight",
                "TotalNoOfPacksPackageType": "Packs",
                "PackType": "Packs",
                "LengthUnit": "Length",
            },
        ),
        CodeDimension("co2e_status", elements=("CO2eDescriptiveStatus",)),
        *map(CodeDimension, SYSTEMS),
    )
}


def mention_pattern(dimension_names: Collection[str]) -> str:
    """Build a regex for the names of the elements that reference the given dimensions at any depth."""
    dimensions = [
        dimension
        for name, dimension in CODE_DIMENSIONS.items()
        if name in dimension_names
    ]
    escaped_names = [
        re.escape(name)
        for dimension in dimensions
        for name in (*dimension.elements, *dimension.roles)
    ]
    return "|".join(
        escaped_names
        + [dimension.pattern for dimension in dimensions if dimension.pattern]
    )


def _lookup_by_element(mention: str, mapping: dict[str, str]) -> str:
    entries = ", ".join(f"'{name}', '{value}'" for name, value in mapping.items())
    return f"map({entries})[{mention}._name]"


def mentioned_dimension(mention: str) -> str:
    """Return a SQL expression for the name of the dimension that a mention references."""
    dimensions = CODE_DIMENSIONS.values()
    dim_by_element = {
        name: dim.name
        for dim in dimensions
        for name in (*dim.elements, *dim.roles, *dim.in_context)
    }
    when_clauses = " ".join(
        f"WHEN {mention}._name RLIKE '^{dim.pattern}$' THEN '{dim.name}'"
        for dim in dimensions
        if dim.pattern
    )
    return f"coalesce({_lookup_by_element(mention, dim_by_element)}, CASE {when_clauses} END)"


def mentioned_label(mention: str, dimension: str) -> str:
    """Return a SQL expression for a mention's Name or Description, falling back to its code if blank."""
    uses_name_label = one_of(
        dimension, [dim.name for dim in CODE_DIMENSIONS.values() if dim.label == "Name"]
    )
    return first_given(
        f"if({uses_name_label}, {mention}.Name, {mention}.Description)",
        f"{mention}.Code",
    )


def mentioned_role(mention: str) -> str:
    """Return a SQL expression for a mention's `code_type`, which is null for dimensions without roles."""
    return _lookup_by_element(
        mention,
        {
            name: role
            for dim in CODE_DIMENSIONS.values()
            for name, role in dim.roles.items()
        },
    )
