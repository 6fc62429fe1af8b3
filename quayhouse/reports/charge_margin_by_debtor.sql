WITH sums AS (
    SELECT company.code AS company_code, org_code AS debtor_code, charge_code, count(*) AS lines,
           CAST(coalesce(sum(sell_local_amount), 0) AS DECIMAL(28,4)) AS revenue,
           CAST(coalesce(sum(cost_local_amount), 0) AS DECIMAL(28,4)) AS cost,
           count(*) FILTER (cost_local_amount > sell_local_amount) AS loss_lines
    FROM fact_charge_lines
    LEFT JOIN dim_codes AS company ON company.code_key = company_key
    LEFT JOIN dim_organizations ON org_key = debtor_org_key
    WHERE invoice_key IS NULL AND (
        (sub_shipment_key IS NULL AND shipment_key IN (SELECT shipment_key FROM fact_shipments))
        OR (shipment_key IS NULL AND sub_shipment_key IN (SELECT sub_shipment_key FROM fact_sub_shipments)))
    GROUP BY 1, 2, 3
)
SELECT company_code, debtor_code, charge_code, lines, revenue, cost, CAST(revenue - cost AS DECIMAL(28,4)) AS margin,
       CAST(revenue - cost AS DOUBLE) / CAST(nullif(revenue, 0) AS DOUBLE) AS margin_rate, loss_lines
FROM sums
