WITH calendar AS (
    SELECT CAST(day AS DATE) AS day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2040-12-31', INTERVAL 1 DAY) AS days(day)
)
SELECT org_code, currency.code AS currency_code,
       CASE WHEN day IS NULL THEN 'unknown'
            WHEN DATE '2025-07-06' - day <= 0 THEN 'not_due'
            WHEN DATE '2025-07-06' - day <= 30 THEN '1_30'
            WHEN DATE '2025-07-06' - day <= 60 THEN '31_60'
            WHEN DATE '2025-07-06' - day <= 90 THEN '61_90'
            ELSE 'over_90' END AS bucket,
       count(*) AS invoices, CAST(sum(outstanding) AS DECIMAL(28,4)) AS outstanding,
       min(date_key) AS oldest_due_date_key
FROM fact_invoices
LEFT JOIN dim_organizations USING (org_key)
LEFT JOIN dim_codes AS currency ON currency.code_key = local_currency_key
LEFT JOIN calendar ON date_key = due_date_key
WHERE is_cancelled IS NOT TRUE AND outstanding <> 0
GROUP BY 1, 2, 3
