WITH charges AS (
    SELECT shipment_key, sell_local_amount FROM fact_charge_lines WHERE sub_shipment_key IS NULL AND invoice_key IS NULL
    UNION ALL
    SELECT sub.shipment_key, sell_local_amount
    FROM fact_charge_lines AS line JOIN fact_sub_shipments AS sub USING (sub_shipment_key)
    WHERE line.shipment_key IS NULL AND invoice_key IS NULL
), billed AS (
    SELECT * FROM fact_invoices WHERE job_type = 'ForwardingShipment' AND is_cancelled IS NOT TRUE
), sums AS (
    SELECT shipment_ref,
           (SELECT count(*) FROM fact_sub_shipments AS sub WHERE sub.shipment_key = s.shipment_key) AS sub_shipments,
           (SELECT CAST(coalesce(sum(sell_local_amount), 0) AS DECIMAL(28,4))
            FROM charges WHERE charges.shipment_key = s.shipment_key) AS charged,
           (SELECT count(*) FROM billed WHERE job_number = shipment_ref) AS invoices,
           (SELECT CAST(coalesce(sum(local_ex_vat), 0) AS DECIMAL(28,4))
            FROM billed WHERE job_number = shipment_ref) AS invoiced
    FROM fact_shipments AS s
)
SELECT *, CASE WHEN invoices = 0 THEN 'unbilled' WHEN invoiced < charged THEN 'under'
               WHEN invoiced = charged THEN 'even' ELSE 'over' END AS status
FROM sums
