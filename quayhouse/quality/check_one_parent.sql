WITH children AS (
    SELECT 'fact_charge_lines' AS table_name, charge_line_key AS row_key, shipment_key, sub_shipment_key, invoice_key
    FROM fact_charge_lines
    UNION ALL
    SELECT 'fact_transport_legs', leg_key, shipment_key, sub_shipment_key, invoice_key FROM fact_transport_legs
    UNION ALL
    SELECT 'fact_milestones', milestone_key, shipment_key, sub_shipment_key, invoice_key FROM fact_milestones
)
SELECT table_name, row_key, CAST(list_count([shipment_key, sub_shipment_key, invoice_key]) AS INTEGER) AS parent_count,
       concat_ws(',', CASE WHEN shipment_key IS NOT NULL THEN 'shipment_key' END,
                      CASE WHEN sub_shipment_key IS NOT NULL THEN 'sub_shipment_key' END,
                      CASE WHEN invoice_key IS NOT NULL THEN 'invoice_key' END) AS parents
FROM children
WHERE parent_count <> 1
