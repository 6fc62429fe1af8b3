"""Tests that repair matches a row-by-row reference implementation and is idempotent."""

from quayhouse.quality import repair
from quayhouse.quality.integrity import audit
from quayhouse.quality.repair import REPAIRABLE_TABLES, repair_tables
from quayhouse.warehouse import store
from quayhouse.warehouse.setup import create_working_copy
from tests.brute_force.terms import calendar
from tests.compare import assert_rows_equal

PARENT_TABLES = {
    "sub_shipment_key": "fact_sub_shipments",
    "shipment_key": "fact_shipments",
    "invoice_key": "fact_invoices",
    "org_key": "dim_organizations",
}


def repair_row_by_row(data):
    parent_keys = {
        key: {getattr(row, key) for row in getattr(data, table)}
        for key, table in PARENT_TABLES.items()
    }
    dimensions = {row.code_key: row.dim_name for row in data.dim_codes}
    removed_sub_shipment_keys = set()

    def get_fk_violation(column, value):
        if column.endswith("date_key"):
            return calendar(value) is None and "not_in_calendar"
        if parent_column := next(
            (key for key in PARENT_TABLES if column.endswith(key)), None
        ):
            return value not in parent_keys[parent_column] and "unknown"
        return (
            "unknown"
            if value not in dimensions
            else not column.endswith(f"{dimensions[value]}_key") and "wrong_dimension"
        )

    for table in (table_def.name for table_def in REPAIRABLE_TABLES):
        seen = set()
        for row in getattr(data, table):
            (_, key), *fields = vars(row).items()
            parent_fields = [
                field
                for field in fields
                if field[0] in PARENT_TABLES
                and (field[0] == "org_key") == table.startswith("dim_")
            ]
            parent_refs = [field for field in parent_fields if field[1] is not None]
            foreign_keys = [
                field
                for field in fields
                if field[0].endswith("_key") and field[1] is not None
            ]
            violations = {
                column: reason
                for column, value in foreign_keys
                if (reason := get_fk_violation(column, value))
            }
            dedup_key = tuple(
                None if column in violations else value for column, value in fields
            )
            dedup_key = (
                (*parent_refs, row.display_sequence, row.charge_code)
                if table == "fact_charge_lines"
                else dedup_key
            )
            removal_reasons = {
                "parent_count": parent_fields and len(parent_refs) != 1,
                "orphan": parent_refs and parent_refs[0][0] in violations,
                "parent_removed": dict(parent_refs).get("sub_shipment_key")
                in removed_sub_shipment_keys,
                "no_source": table in ("fact_charge_lines", "fact_milestones")
                and row.doc_source is None,
                "duplicate": len(parent_fields) == 3 and dedup_key in seen,
            }
            if reason := next(filter(removal_reasons.get, removal_reasons), None):
                removed_sub_shipment_keys.update(
                    [key] if table == "fact_sub_shipments" else []
                )
                yield table, key, "", reason
            else:
                seen.add(dedup_key)
                yield from (
                    (table, key, *violation) for violation in violations.items()
                )


def test_repair_matches_reference_and_is_idempotent(spark, sample):
    warehouse = create_working_copy(spark, sample.location)
    expected = list(repair_row_by_row(sample))
    assert len({row[3] for row in expected}) >= 5
    assert_rows_equal(
        repair_tables(warehouse).select(
            "table_name", "row_key", "column_name", "reason"
        ),
        expected,
    )
    assert repair_tables(warehouse).isEmpty()


def test_repair_and_audit_do_not_broadcast_large_tables(spark, hostile, monkeypatch):
    monkeypatch.setattr(store, "SMALL_TABLE_BYTES", 0)
    warehouse = create_working_copy(spark, hostile.location)
    materialize = repair.materialize
    captured_dfs = [audit(warehouse.snapshot())]

    def materialize_spy(df, *args):
        captured_dfs.append(df)
        return materialize(df, *args)

    monkeypatch.setattr(repair, "materialize", materialize_spy)
    changes_df = repair_tables(warehouse).select(
        "table_name", "row_key", "column_name", "reason"
    )
    assert_rows_equal(changes_df, [row[:4] for row in repair_row_by_row(hostile)])
    assert not any(
        "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()
        for df in captured_dfs
    )
