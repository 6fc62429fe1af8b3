WITH keys AS (
    SELECT 'fact_invoices' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS('_key$') AS BIGINT) FROM fact_invoices)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (invoice_key))))
    UNION ALL
    SELECT 'fact_shipments' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS('_key$') AS BIGINT) FROM fact_shipments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (shipment_key))))
    UNION ALL
    SELECT 'fact_sub_shipments' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS('_key$') AS BIGINT) FROM fact_sub_shipments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sub_shipment_key))))
    UNION ALL
    SELECT 'fact_charge_lines' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS('_key$') AS BIGINT) FROM fact_charge_lines)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (charge_line_key))))
    UNION ALL
    SELECT 'fact_transport_legs' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS('_key$') AS BIGINT) FROM fact_transport_legs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (leg_key))))
    UNION ALL
    SELECT 'fact_milestones' AS table_name, column_name, value
    FROM (SELECT CAST(COLUMNS('_key$') AS BIGINT) FROM fact_milestones)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (milestone_key))))
), judged AS (
    SELECT *, CASE
        WHEN column_name LIKE '%date_key'
            THEN value BETWEEN 20000101 AND 20401231 AND try_strptime(CAST(value AS VARCHAR), '%Y%m%d') IS NOT NULL
        WHEN column_name LIKE '%org_key' THEN value IN (SELECT org_key FROM dim_organizations)
        WHEN column_name = 'invoice_key' THEN value IN (SELECT invoice_key FROM fact_invoices)
        WHEN column_name = 'shipment_key' THEN value IN (SELECT shipment_key FROM fact_shipments)
        WHEN column_name = 'sub_shipment_key' THEN value IN (SELECT sub_shipment_key FROM fact_sub_shipments)
        ELSE value IN (SELECT code_key FROM dim_codes) END AS is_known
    FROM keys
)
SELECT table_name, column_name, count(*) - count(value) AS null_rows, count(value) AS checked_rows,
       count(value) FILTER (NOT is_known) AS orphan_rows, count(DISTINCT value) FILTER (NOT is_known) AS orphan_values
FROM judged
GROUP BY 1, 2
