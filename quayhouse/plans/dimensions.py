"""Dimension merges. Members are never deleted, and each attribute takes the latest value provided for it.

References are first pre-aggregated to one row per code, before any shuffle. Only those rows are joined to their
surrogate keys and merged with the existing members.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.functions import freight
from quayhouse.functions.values import one_of
from quayhouse.model import codes, records, tables
from quayhouse.model.fields import Record, key_of
from quayhouse.model.sequences import SEQUENCES, row_key, token
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import add_lookup_columns, union_all
from quayhouse.operators.merges import (
    Changes,
    insert_if_absent,
    get_latest_updates,
    merge_attributes,
    version_stamp_sql,
    attribute_update_sql,
)
from quayhouse.plans.batch import Batch, Plan, Step
from quayhouse.plans.sets import insert_new_children

CODE_MEMBER = ("code_key", "dim_name", "code")

# Attributes that are updated together, keyed by the name under which `set_by` records their source.
CODE_GROUPS = {
    "naming": ("label", "code_type"),
    "address": records.ADDRESS.names,
    "country": ("country_key",),
    "port": ("port_key",),
    "screening_status": ("screening_status_key",),
}

ORGANIZATION_GROUPS = {
    "naming": ("company_name",),
    "address": records.ADDRESS.names,
    "government_number": records.GOVERNMENT_NUMBER.names,
    "country": ("country_key",),
    "port": ("port_key",),
}

# Attribute groups that hold a foreign key to the code dimension of the same name.
_REFERENCES = Record(records.LOCATION, records.SCREENING)


def element_version_stamp(element: str) -> str:
    """Return SQL for an element's version stamp, which is its position in load order."""
    return version_stamp_sql("concat(folder, '/', file_name)", f"{element}._no")


def _reference_updates(
    fields: Record, element: str, condition: str = "true"
) -> list[str]:
    """Build an update expression for each referenced code. Null codes are skipped so an existing key is never cleared."""
    code_exprs = {field.entity: f"{element}.`{field.paths[0]}`" for field in fields}
    return [
        f"{attribute_update_sql(element_version_stamp(element), {'code': code}, f'{condition} AND {code} IS NOT NULL')} AS {entity}"
        for entity, code in code_exprs.items()
    ]


def with_surrogate_key(
    batch: Batch, df: DataFrame, sequence: str, member_token: str, key_col: str
) -> DataFrame:
    """Look up the surrogate key of a member referenced by the batch and add it as `key_col`."""
    members = batch.members.of(sequence)
    return add_lookup_columns(
        df, member_token, members.few(members.rows), "token", **{key_col: "key"}
    )


def _get_keyed_updates(
    batch: Batch, sequence: str, business_key: Sequence[str], *update_dfs: DataFrame
) -> DataFrame:
    """Return the latest updates for each member, with its own code and referenced codes resolved to surrogate keys."""
    updates_df = union_all(update_dfs)
    attribute_groups = [
        column
        for column in updates_df.columns
        if column not in (*business_key, *LOAD_ORDER)
    ]
    latest_df = get_latest_updates(
        updates_df, business_key, attribute_groups, LOAD_ORDER
    )
    keyed_df = with_surrogate_key(
        batch, latest_df, sequence, SEQUENCES[sequence].token, SEQUENCES[sequence].key
    )
    for field in (field for field in _REFERENCES if field.entity in attribute_groups):
        entity = field.entity
        keyed_df = with_surrogate_key(
            batch, keyed_df, "code", token(repr(entity), f"{entity}.code"), field.name
        )
        update_expr = attribute_update_sql(
            f"{entity}.stamp", {field.name: field.name}, f"{entity} IS NOT NULL"
        )
        keyed_df = keyed_df.withColumn(entity, F.expr(update_expr))
    return keyed_df


def extract_code_references(batch: Batch) -> DataFrame:
    """Return one row per code reference (`mention`), with its `dim_name`, `code` and `naming` update."""
    naming_exprs = {
        "label": codes.mentioned_label("mention", "dim_name"),
        "code_type": codes.mentioned_role("mention"),
    }
    return (
        batch.parsed.rows.selectExpr(*LOAD_ORDER, "explode(mentions) AS mention")
        .selectExpr(
            "*",
            "mention.Code AS code",
            f"{codes.mentioned_dimension('mention')} AS dim_name",
        )
        .selectExpr(
            "*",
            f"{attribute_update_sql(element_version_stamp('mention'), naming_exprs)} AS naming",
        )
    )


def _branch_address_updates(batch: Batch) -> DataFrame:
    return batch.parsed.rows.where(
        "branch_address IS NOT NULL AND branch.`Branch/Code` IS NOT NULL"
    ).selectExpr(
        *LOAD_ORDER,
        "'branch' AS dim_name",
        "branch.`Branch/Code` AS code",
        f"{attribute_update_sql(element_version_stamp('branch_address'), records.ADDRESS.values('branch_address'))} AS address",
        *_reference_updates(_REFERENCES, "branch_address"),
    )


def system_code_updates(batch: Batch) -> DataFrame:
    """Build updates for enterprises, servers and data providers.

    These are insert-only, because their version stamp is lower than any existing one.
    """
    naming_expr = attribute_update_sql(
        version_stamp_sql("''", -1),
        {"label": "code", "code_type": "CAST(NULL AS STRING)"},
    )
    return batch.members.rows.where(one_of("entity", codes.SYSTEMS)).selectExpr(
        *LOAD_ORDER,
        "entity AS dim_name",
        "code",
        "key AS code_key",
        f"{naming_expr} AS naming",
    )


def _with_port_countries(batch: Batch, members_df: DataFrame) -> DataFrame:
    """Set the country of each port ever referenced by a document from its code prefix, once that country exists."""
    new_countries_df = batch.members.rows.where(
        "entity = 'country' AND NOT has_row"
    ).select("code", "key")
    countries_df = (
        batch.stored.table("dim_country")
        .select("code", "code_key")
        .union(new_countries_df)
    )
    prefix_expr = f"CASE WHEN dim_name = 'port' AND set_by['naming'] IS NOT NULL THEN {freight.port_country('code')} END"
    enriched_df = add_lookup_columns(
        members_df, prefix_expr, countries_df, "code", port_country_key="code_key"
    )
    return enriched_df.withColumn(
        "country_key", F.expr("coalesce(port_country_key, country_key)")
    )


def merge_codes(batch: Batch, plan: Plan) -> DataFrame:
    """Merge all code dimensions in one job. They are small, so the table is fully overwritten."""
    company_country_exprs = _reference_updates(
        records.LOCATION.only("country_key"), "mention", "dim_name = 'company'"
    )
    update_dfs = [
        extract_code_references(batch).selectExpr(
            "* EXCEPT (mention)", *company_country_exprs
        )
    ]
    if "branch" in plan.entities:
        update_dfs.append(_branch_address_updates(batch))
    updates_df = union_all(
        [
            _get_keyed_updates(batch, "code", ("code", "dim_name"), *update_dfs),
            system_code_updates(batch),
        ]
    )
    merged_df = merge_attributes(
        batch.stored.read(plan.table), updates_df, CODE_MEMBER, CODE_GROUPS, LOAD_ORDER
    )
    return _with_port_countries(batch, merged_df)


def code_plan(dimensions: Collection[str]) -> Plan:
    """Build the plan for the given code dimensions and the countries, ports and statuses they reference."""
    parts = ("branch", "branch_address") if "branch" in dimensions else ()
    attributes = [
        name
        for dimension in dimensions
        for name in codes.CODE_DIMENSIONS[dimension].attributes
    ]
    referenced_entities = tables.CODES.fields.only(*attributes).entities
    return Plan(
        tables.CODES,
        Step.MEMBERS,
        merge_codes,
        parts,
        entities=(*dimensions, *referenced_entities),
    )


def _get_referenced_keys(batch: Batch, sequence: str) -> DataFrame:
    """Return the surrogate keys of the members referenced by the batch."""
    members = batch.members.of(sequence)
    return members.few(members.rows.selectExpr(f"key AS {SEQUENCES[sequence].key}"))


def merge_organizations(batch: Batch, plan: Plan) -> Changes:
    """Upsert organizations.

    Any reference updates the name and, if provided, the location. Other attributes come only from invoice addresses.
    """

    def extract_updates(part: str, *update_exprs: str) -> DataFrame:
        return (
            batch.parsed.rows.selectExpr(*LOAD_ORDER, f"explode({part}) AS party")
            .selectExpr(
                *LOAD_ORDER,
                *records.PARTY.only("org_code").columns("party"),
                *update_exprs,
            )
            .where("org_code IS NOT NULL")
        )

    version_stamp = element_version_stamp("party")
    gov_number_exprs = records.GOVERNMENT_NUMBER.values("party")
    has_gov_number = f"coalesce({', '.join(gov_number_exprs.values())}) IS NOT NULL"
    party_updates_df = extract_updates(
        "parties",
        f"{attribute_update_sql(version_stamp, records.PARTY.only('company_name').values('party'))} AS naming",
        *_reference_updates(records.LOCATION, "party"),
    )
    address_updates_df = extract_updates(
        "addresses",
        f"{attribute_update_sql(version_stamp, records.ADDRESS.values('party'))} AS address",
        f"{attribute_update_sql(version_stamp, gov_number_exprs, has_gov_number)} AS government_number",
    )
    updates_df = _get_keyed_updates(
        batch, "organization", ("org_code",), party_updates_df, address_updates_df
    )
    existing_df = batch.stored.read(
        plan.table, _get_referenced_keys(batch, "organization"), batch.within("org_key")
    )
    return Changes(
        merge_attributes(
            existing_df,
            updates_df,
            ("org_key", "org_code"),
            ORGANIZATION_GROUPS,
            LOAD_ORDER,
        )
    )


def merge_registrations(batch: Batch, plan: Plan) -> Changes:
    """Insert each registration number once per organization and address type. Existing rows are never updated."""
    incoming_df = (
        batch.with_parts(batch.documents.rows.where("family = 'AR'"), *plan.parts)
        .selectExpr("* EXCEPT (registrations)", "explode(registrations) AS number")
        .selectExpr(
            *LOAD_ORDER,
            f"{row_key('number._no')} AS registration_key",
            f"{key_of('organization', 'number.`../../OrganizationCode`')} AS org_key",
            "number.`../../AddressType` AS address_type",
            *records.REGISTRATION.columns("number"),
        )
        .where("org_key IS NOT NULL AND reg_value IS NOT NULL")
    )
    existing_df = batch.stored.versions_near(
        plan.table, _get_referenced_keys(batch, "organization"), batch.within("org_key")
    )
    return insert_new_children(plan.table, existing_df, incoming_df)


def merge_jobs(batch: Batch, plan: Plan) -> Changes:
    """Insert new jobs, identified by type and number. Existing rows are never updated."""
    incoming_df = batch.members.of("job").rows.selectExpr(
        *LOAD_ORDER,
        "key AS job_key",
        r"split_part(code, '\t', 1) AS job_type",
        r"split_part(code, '\t', 2) AS job_number",
    )
    existing_df = batch.stored.versions_near(
        plan.table, _get_referenced_keys(batch, "job"), batch.within("job_key")
    )
    return insert_if_absent(existing_df, incoming_df, ["job_key"], LOAD_ORDER)


CODES = code_plan(codes.CODE_DIMENSIONS)
ORGANIZATIONS = Plan(
    tables.ORGANIZATIONS,
    Step.MEMBERS,
    merge_organizations,
    parts=("parties", "addresses"),
)
REGISTRATIONS = Plan(
    tables.REGISTRATIONS, Step.DOCUMENTS, merge_registrations, parts=("registrations",)
)
JOBS = Plan(tables.JOBS, Step.MEMBERS, merge_jobs)
