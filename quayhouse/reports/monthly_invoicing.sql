WITH calendar AS (
    SELECT CAST(day AS DATE) AS day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2040-12-31', INTERVAL 1 DAY) AS days(day)
), months AS (
    SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
           currency.code AS currency_code, grp.code AS account_group, count(*) AS invoices,
           CAST(sum(local_ex_vat) AS DECIMAL(28,4)) AS net, CAST(sum(local_vat) AS DECIMAL(28,4)) AS vat,
           CAST(sum(local_total) AS DECIMAL(28,4)) AS total
    FROM fact_invoices
    JOIN calendar ON date_key = transaction_date_key
    LEFT JOIN dim_codes AS currency ON currency.code_key = local_currency_key
    LEFT JOIN dim_codes AS grp ON grp.code_key = account_group_key
    WHERE is_cancelled IS NOT TRUE
    GROUP BY 1, 2, 3, 4
)
SELECT this.*,
       CAST(sum(this.total) OVER (PARTITION BY this.year, this.currency_code, this.account_group ORDER BY this.month)
            AS DECIMAL(28,4)) AS year_to_date,
       earlier.total AS total_year_before
FROM months AS this
LEFT JOIN months AS earlier ON earlier.year = this.year - 1 AND earlier.month = this.month
    AND earlier.currency_code IS NOT DISTINCT FROM this.currency_code
    AND earlier.account_group IS NOT DISTINCT FROM this.account_group
