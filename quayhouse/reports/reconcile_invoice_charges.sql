WITH sums AS (
    SELECT invoice_number, local_ex_vat, count(charge_line_key) AS lines,
           CAST(coalesce(sum(sell_local_amount), 0) AS DECIMAL(28,4)) AS line_total
    FROM fact_invoices AS invoice
    LEFT JOIN fact_charge_lines AS line
        ON line.invoice_key = invoice.invoice_key AND shipment_key IS NULL AND sub_shipment_key IS NULL
    GROUP BY 1, 2
)
SELECT invoice_number,
       CASE WHEN lines = 0 THEN 'no_lines' WHEN local_ex_vat IS NULL THEN 'no_amount' ELSE 'differs' END AS finding,
       lines, local_ex_vat, line_total, CAST(local_ex_vat - line_total AS DECIMAL(28,4)) AS difference
FROM sums
WHERE lines = 0 OR local_ex_vat IS DISTINCT FROM line_total
