"""Build child table rows from the collections in a document.

A *set* is the group of rows that one document supplies for one parent in one table. A *level* identifies the
parent: the document's invoice, its shipment or its nth sub-shipment. The winning sets are selected once for all
tables, on narrow rows. Each table then reads, explodes and casts only the winners, without a shuffle by parent.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.model import records
from quayhouse.model.fields import Record
from quayhouse.model.sequences import UNDER_INVOICE, UNDER_SHIPMENT, UNDER_SUB, row_key
from quayhouse.model.tables import LOAD_ORDER, Table
from quayhouse.operators.joins import broadcast_or_shuffle
from quayhouse.operators.lists import explode_members, explode_distinct
from quayhouse.operators.merges import Changes, insert_if_absent
from quayhouse.operators.picking import last_per_group
from quayhouse.plans.batch import Batch, Plan, SetReplacementRule, Step

INVOICE_LEVEL, SHIPMENT_LEVEL = -1, 0

_PARENT_KIND = (
    f"CASE level WHEN {INVOICE_LEVEL} THEN {UNDER_INVOICE} WHEN {SHIPMENT_LEVEL} THEN {UNDER_SHIPMENT}"
    f" ELSE {UNDER_SUB} END"
)

# Maps each parent key column to its parent kind and the SQL for its value in a row with a `level` column.
_PARENTS = {
    "sub_shipment_key": (UNDER_SUB, "sub_shipment_key"),
    "invoice_key": (UNDER_INVOICE, f"if(level = {INVOICE_LEVEL}, invoice_key, NULL)"),
    "shipment_key": (
        UNDER_SHIPMENT,
        f"if(level = {SHIPMENT_LEVEL}, shipment_key, NULL)",
    ),
}


def candidate_sets_sql(plans: Iterable[Plan]) -> str:
    """Return SQL for the array of all candidate sets in one parsed document."""

    def entry_sql(
        table_name: str,
        condition: str,
        level: int | str,
        element_no: str = "0",
        waybill: str = "''",
    ) -> str:
        fields = f"'{table_name}' AS table_name, {level} AS level, {element_no} AS element_no, {waybill} AS waybill"
        return f"CASE WHEN {condition} THEN struct({fields}) END"

    # The first entry is always null. It sets the array's element type when there are no other entries.
    document_entries = [entry_sql("", "false", 0)]
    sub_entries = []
    for plan in (plan for plan in plans if plan.sets):
        table_name, rule = plan.table.name, plan.sets
        for source, family, level in (
            (rule.to_invoice, "AR", INVOICE_LEVEL),
            (rule.to_embedded, "AR", SHIPMENT_LEVEL),
            (rule.to_shipment, "CSL", SHIPMENT_LEVEL),
        ):
            if source:
                document_entries.append(
                    entry_sql(
                        table_name, f"family = '{family}' AND {source.condition}", level
                    )
                )
        if plan.after is Step.SUBS:
            has_members = f"size(get({rule.to_subs}, i + 1)) > 0"
            sub_entries.append(
                entry_sql(
                    table_name,
                    has_members,
                    "i + 1",
                    "sub._no",
                    "coalesce(sub.WayBillNumber, '')",
                )
            )
    arrays = [f"array({', '.join(document_entries)})"]
    if sub_entries:
        arrays.append(
            f"flatten(transform(subs, (sub, i) -> array({', '.join(sub_entries)})))"
        )
    return f"array_compact(concat({', '.join(arrays)}))"


def get_latest_candidate_sets(parsed_df: DataFrame) -> DataFrame:
    """Return the latest candidate set per table, family and invoice or shipment, as a `target` of its source file."""
    candidates_df = (
        parsed_df.selectExpr(
            *LOAD_ORDER, "family", "invoice_number", "shipment_ref", "inline(offers)"
        )
        .selectExpr(
            "*", f"if(level = {INVOICE_LEVEL}, invoice_number, shipment_ref) AS parent"
        )
        .where(f"level <= {SHIPMENT_LEVEL} AND parent IS NOT NULL")
    )
    return last_per_group(
        candidates_df, ["parent", "level", "family", "table_name"], LOAD_ORDER
    ).selectExpr(
        *LOAD_ORDER,
        "struct(table_name, level, CAST(NULL AS BIGINT) AS sub_shipment_key) AS target",
    )


def get_winning_documents(batch: Batch, table: Table) -> DataFrame:
    """Return the keyed documents that have a winning set for `table`, with `targets` filtered to that table."""
    return batch.documents.rows.where(
        f"array_contains(targets.table_name, '{table.name}')"
    ).withColumn(
        "targets",
        F.expr(f"filter(targets, target -> target.table_name = '{table.name}')"),
    )


def _members_sql(rule: SetReplacementRule) -> str:
    """Return SQL that selects the member array for the parent at `level`."""
    branches = {
        f"level = {INVOICE_LEVEL}": rule.to_invoice and rule.to_invoice.members,
        f"level > {SHIPMENT_LEVEL}": rule.to_subs and f"get({rule.to_subs}, level)",
        "family = 'AR'": rule.to_embedded and rule.to_embedded.members,
        "family = 'CSL'": rule.to_shipment and rule.to_shipment.members,
    }
    return f"CASE {' '.join(f'WHEN {case} THEN {members}' for case, members in branches.items() if members)} END"


def explode_winning_sets(batch: Batch, plan: Plan, *set_exprs: str) -> DataFrame:
    """Explode each winning set to one row per `member`, with uncast string fields and any extra `set_exprs`."""
    winners_df = batch.with_parts(get_winning_documents(batch, plan.table), *plan.parts)
    return explode_set_members(
        winners_df.selectExpr("* EXCEPT (targets)", "inline(targets)"), plan, *set_exprs
    )


def explode_set_members(
    candidates_df: DataFrame, plan: Plan, *set_exprs: str
) -> DataFrame:
    """Explode each set, given as document parts and a `level`, to one row per `member` that the plan's rule keeps."""
    rule = plan.sets
    sets_df = candidates_df.selectExpr(
        f"* EXCEPT ({', '.join(plan.parts)})",
        f"{_members_sql(rule)} AS members",
        f"{rule.unless_in or 'NULL'} AS known",
        *set_exprs,
    )
    if rule.identity is None:
        return explode_members(sets_df, "members")
    return explode_distinct(
        sets_df, "members", rule.identity, rule.distinct_if, rule.unless_in and "known"
    )


def explode_document_members(
    batch: Batch, plan: Plan, members_expr: str, family: str | None = None
) -> DataFrame:
    """Explode every document to one row per `member`, under its invoice (AR) or its shipment (CSL)."""
    df = batch.with_parts(get_document_parents(batch, family), *plan.parts)
    return explode_members(
        df.selectExpr(
            f"* EXCEPT ({', '.join(plan.parts)})", f"{members_expr} AS members"
        ),
        "members",
    )


def get_document_parents(batch: Batch, family: str | None = None) -> DataFrame:
    """Return the keyed documents of one or both families, each with only its own family's parent key."""
    has_parent = {"AR": "invoice_key IS NOT NULL", "CSL": "family = 'CSL'"}
    return batch.documents.rows.where(
        has_parent.get(family) or " OR ".join(has_parent.values())
    ).selectExpr(
        "* EXCEPT (shipment_key)",
        "if(family = 'CSL', shipment_key, NULL) AS shipment_key",
        "CAST(NULL AS BIGINT) AS sub_shipment_key",
        f"if(family = 'AR', {INVOICE_LEVEL}, {SHIPMENT_LEVEL}) AS level",
    )


def build_child_rows(
    members_df: DataFrame, table: Table, record: Record, **extra_exprs: str
) -> DataFrame:
    """Cast each `member` to typed columns and add its row key, parent keys, position and document context."""
    column_exprs = {
        table.key[0]: row_key("member._no", _PARENT_KIND),
        **{parent: _PARENTS[parent][1] for parent in table.parents},
        **{name: name for name in (*LOAD_ORDER, *records.CHILD_CONTEXT.names)},
        "doc_source": "family",
        "position": "place + 1",
        **record.values("member"),
        **extra_exprs,
    }
    return members_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def get_replaced_rows(batch: Batch, table: Table) -> DataFrame | None:
    """Return the stored rows whose parent and family get a new set, or that reference a removed sub-shipment."""
    if not batch.stored.has(table):
        return None
    parent_key = f"coalesce({', '.join(expr for _, expr in _PARENTS.values())})"
    scopes_df = (
        batch.documents.rows.selectExpr(
            "family", "invoice_key", "shipment_key", "inline(targets)"
        )
        .where(f"table_name = '{table.name}'")
        .selectExpr(
            f"{_PARENT_KIND} AS _kind", f"{parent_key} AS _parent", "family AS _family"
        )
    )
    max_rows = batch.documents.count
    if batch.subs:
        removed_df = batch.subs.rows.where("state = 'removed'").selectExpr(
            str(UNDER_SUB), "sub_shipment_key", "NULL"
        )
        scopes_df = scopes_df.union(removed_df)
        max_rows = max_rows + batch.subs.count
    parents = [parent for parent in _PARENTS if parent in table.parents]
    kind_cases = " ".join(
        f"WHEN {parent} IS NOT NULL THEN {_PARENTS[parent][0]}" for parent in parents
    )
    parent_count = " + ".join(
        f"CAST({parent} IS NOT NULL AS INT)" for parent in parents
    )
    in_scope = (
        f"_kind = CASE {kind_cases} END AND _parent = coalesce({', '.join(parents)})"
        f" AND (_family IS NULL OR (_family = doc_source AND {parent_count} = 1))"
    )
    stored_df = batch.stored.versions(table, within=batch.within(*parents))
    return stored_df.join(
        broadcast_or_shuffle(scopes_df, max_rows), F.expr(in_scope), "left_semi"
    )


def replace_sets(batch: Batch, plan: Plan) -> Changes:
    """Replace each parent's stored rows from a family with the latest candidate set from that family."""
    children_df = build_child_rows(
        explode_winning_sets(batch, plan), plan.table, plan.sets.record
    )
    return Changes(children_df, get_replaced_rows(batch, plan.table))


def build_replacement_plan(
    table: Table, parts: tuple[str, ...], rule: SetReplacementRule
) -> Plan:
    """Build the plan for a table whose load is fully defined by a `SetReplacementRule`."""
    return Plan(
        table, Step.SUBS if rule.to_subs else Step.DOCUMENTS, replace_sets, parts, rule
    )


def insert_new_children(
    table: Table,
    stored_df: DataFrame,
    incoming_df: DataFrame,
    natural_key: tuple[str, ...] | None = None,
) -> Changes:
    """Insert the rows with a new natural key, keeping the first row per key in load order."""
    (key,) = table.key
    tiebreaker = "position" if "position" in table.fields.names else key
    return insert_if_absent(
        stored_df,
        incoming_df,
        natural_key or table.unique,
        LOAD_ORDER,
        [tiebreaker],
        key,
    )
