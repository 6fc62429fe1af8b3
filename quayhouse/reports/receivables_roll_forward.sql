WITH days AS (
    SELECT CAST(strftime(day, '%Y%m%d') AS INT) AS date_key
    FROM generate_series(DATE '2000-01-01', DATE '2025-07-06', INTERVAL 1 DAY) AS days(day)
), months AS (
    SELECT date_key // 100 AS month, max(date_key) AS last_day FROM days GROUP BY 1
), lines AS (
    SELECT company.code AS company_code, org_code AS debtor_code, sell_local_amount AS amount, sold.date_key AS sold,
           CASE WHEN paid.date_key IS NULL THEN 99999999 ELSE greatest(sold.date_key, paid.date_key) END AS paid,
           due.date_key AS due
    FROM fact_charge_lines AS line
    JOIN fact_invoices AS invoice USING (invoice_key)
    JOIN days AS sold ON sold.date_key = sell_date_key
    LEFT JOIN days AS paid ON paid.date_key = paid_date_key
    LEFT JOIN days AS due ON due.date_key = sell_due_date_key
    LEFT JOIN dim_codes AS company ON code_key = line.company_key
    LEFT JOIN dim_organizations AS debtor ON debtor.org_key = debtor_org_key
    WHERE shipment_key IS NULL AND sub_shipment_key IS NULL AND is_cancelled IS NOT TRUE AND amount IS NOT NULL
)
SELECT company_code, debtor_code, CAST(month AS INT) AS month,
       CAST(sum(if(sold // 100 < month AND paid // 100 >= month, amount, 0)) AS DECIMAL(28,4)) AS opening,
       CAST(sum(if(sold // 100 = month, amount, 0)) AS DECIMAL(28,4)) AS billed,
       CAST(sum(if(paid // 100 = month, amount, 0)) AS DECIMAL(28,4)) AS collected,
       CAST(sum(if(paid > last_day, amount, 0)) AS DECIMAL(28,4)) AS closing,
       CAST(sum(if(paid > last_day AND due < last_day, amount, 0)) AS DECIMAL(28,4)) AS overdue
FROM lines JOIN months ON sold <= last_day
GROUP BY company_code, debtor_code, month
