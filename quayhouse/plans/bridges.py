"""Insert-only bridge tables for many-to-many relationships."""

from functools import partial

from quayhouse.functions.values import text_or_empty
from quayhouse.model import tables
from quayhouse.model.fields import key_of
from quayhouse.model.sequences import row_key
from quayhouse.model.tables import LOAD_ORDER, Table
from quayhouse.operators.merges import Changes
from quayhouse.plans.batch import Batch, Plan, Step
from quayhouse.plans.sets import (
    insert_new_children,
    explode_document_members,
    get_document_parents,
)

_PARTY_LINK_EXPRS = (
    f"{key_of('organization', 'member.OrganizationCode')} AS org_key",
    f"{text_or_empty('member.AddressType')} AS address_type",
)
_ROLE_LINK_EXPRS = (f"{key_of('recipient_role', 'member.Code')} AS recipient_role_key",)


def merge_links(
    batch: Batch, plan: Plan, family: str, link: tuple[str, ...]
) -> Changes:
    """Link the parent of each document in `family` to every member that has a code."""
    parent_key, dimension_key = plan.table.unique[:2]
    links_df = (
        explode_document_members(batch, plan, plan.parts[0], family)
        .selectExpr(
            *LOAD_ORDER, parent_key, f"{row_key('member._no')} AS link_key", *link
        )
        .where(f"{dimension_key} IS NOT NULL")
    )
    existing_df = batch.ever_stored(
        plan.table, get_document_parents(batch, family).select(parent_key)
    )
    return insert_new_children(plan.table, existing_df, links_df)


def _bridge_plan(table: Table, family: str, part: str, link: tuple[str, ...]) -> Plan:
    return Plan(
        table,
        Step.DOCUMENTS,
        partial(merge_links, family=family, link=link),
        parts=(part,),
    )


INVOICE_ORGANIZATIONS = _bridge_plan(
    tables.INVOICE_ORGANIZATIONS, "AR", "party_roles", _PARTY_LINK_EXPRS
)
SHIPMENT_ORGANIZATIONS = _bridge_plan(
    tables.SHIPMENT_ORGANIZATIONS, "CSL", "party_roles", _PARTY_LINK_EXPRS
)
INVOICE_RECIPIENT_ROLES = _bridge_plan(
    tables.INVOICE_RECIPIENT_ROLES, "AR", "recipient_roles", _ROLE_LINK_EXPRS
)
