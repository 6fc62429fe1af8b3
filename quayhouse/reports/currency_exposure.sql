SELECT company.code AS company_code, kept.code AS local_currency, billed.code AS billing_currency,
       count(*) AS open_invoices, CAST(sum(outstanding) AS DECIMAL(28,4)) AS outstanding,
       min(exchange_rate) AS lowest_rate, max(exchange_rate) AS highest_rate
FROM fact_invoices
LEFT JOIN dim_codes AS company ON company.code_key = company_key
LEFT JOIN dim_codes AS kept ON kept.code_key = local_currency_key
LEFT JOIN dim_codes AS billed ON billed.code_key = os_currency_key
WHERE is_cancelled IS NOT TRUE AND outstanding != 0 AND local_currency_key != os_currency_key
GROUP BY 1, 2, 3
