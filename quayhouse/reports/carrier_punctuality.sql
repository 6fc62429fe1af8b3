WITH calendar AS (
    SELECT CAST(day AS DATE) AS day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2040-12-31', INTERVAL 1 DAY) AS days(day)
), own_legs AS (
    SELECT leg.*, shipment_ref, bool_or(doc_source = 'CSL') OVER (PARTITION BY shipment_key) AS documented
    FROM fact_transport_legs AS leg JOIN fact_shipments USING (shipment_key)
    WHERE sub_shipment_key IS NULL AND invoice_key IS NULL
), route_legs AS (
    SELECT * FROM own_legs WHERE doc_source = 'CSL' OR documented IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY shipment_key, leg_order ORDER BY leg_key DESC) = 1
)
SELECT org_code AS carrier_code, lower(transport_mode) AS transport_mode,
       CAST(year(actual.day) AS INTEGER) AS year, CAST(quarter(actual.day) AS INTEGER) AS quarter,
       count(*) AS legs, count(*) FILTER (actual.day > planned.day) AS late_legs,
       avg(CAST(actual.day <= planned.day AS INTEGER)) AS on_time_share,
       avg(actual.day - planned.day) AS mean_delay_days,
       CAST(max(actual.day - planned.day) AS INTEGER) AS max_delay_days
FROM route_legs
JOIN calendar AS planned ON planned.date_key = est_arrival_date_key
JOIN calendar AS actual ON actual.date_key = act_arrival_date_key
LEFT JOIN dim_organizations ON org_key = carrier_org_key
GROUP BY 1, 2, 3, 4
