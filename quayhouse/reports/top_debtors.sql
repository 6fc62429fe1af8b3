WITH debtors AS (
    SELECT company.code AS company_code, currency.code AS currency_code, org_code, company_name,
           CAST(sum(local_total) AS DECIMAL(28,4)) AS invoiced
    FROM fact_invoices
    JOIN dim_organizations USING (org_key)
    JOIN dim_codes AS company ON company.code_key = company_key
    JOIN dim_codes AS currency ON currency.code_key = local_currency_key
    WHERE is_cancelled IS NOT TRUE AND local_total IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT company_code, currency_code,
       CAST(row_number() OVER (PARTITION BY company_code, currency_code ORDER BY invoiced DESC, org_code) AS INTEGER)
           AS debtor_rank,
       org_code, company_name, invoiced,
       CAST(invoiced AS DOUBLE)
           / CAST(nullif(sum(invoiced) OVER (PARTITION BY company_code, currency_code), 0) AS DOUBLE) AS share
FROM debtors
QUALIFY debtor_rank <= 10
