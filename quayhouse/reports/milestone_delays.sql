WITH calendar AS (
    SELECT CAST(day AS DATE) AS day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2040-12-31', INTERVAL 1 DAY) AS days(day)
), newest AS (
    SELECT * FROM fact_milestones JOIN fact_shipments USING (shipment_key)
    WHERE sub_shipment_key IS NULL AND invoice_key IS NULL AND event_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_key, event_code ORDER BY milestone_key DESC) = 1
)
SELECT branch.code AS branch_code, event_code, count(*) AS milestones, count(actual.day) AS reached,
       count(*) FILTER (actual.day > planned.day) AS late,
       count(*) FILTER (actual.day IS NULL AND planned.day < DATE '2025-07-06') AS overdue,
       avg(actual.day - planned.day) AS mean_delay_days
FROM newest
LEFT JOIN calendar AS planned ON planned.date_key = estimated_date_key
LEFT JOIN calendar AS actual ON actual.date_key = actual_date_key
LEFT JOIN dim_codes AS branch ON branch.code_key = branch_key
GROUP BY 1, 2
