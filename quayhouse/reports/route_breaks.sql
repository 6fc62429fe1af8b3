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
), steps AS (
    SELECT shipment_ref, leg_order, coalesce(loading.code, '?') || '>' || coalesce(discharge.code, '?') AS step,
           loading.code <> lag(discharge.code) OVER along AS changes_port,
           departure.day < lag(arrival.day) OVER along AS leaves_early
    FROM route_legs
    LEFT JOIN dim_codes AS loading ON loading.code_key = loading_port_key
    LEFT JOIN dim_codes AS discharge ON discharge.code_key = discharge_port_key
    LEFT JOIN calendar AS departure ON departure.date_key = est_departure_date_key
    LEFT JOIN calendar AS arrival ON arrival.date_key = act_arrival_date_key
    WHERE leg_order IS NOT NULL
    WINDOW along AS (PARTITION BY shipment_ref ORDER BY leg_order)
)
SELECT shipment_ref, CAST(count(*) AS INTEGER) AS legs, string_agg(step, ',' ORDER BY leg_order) AS route,
       CAST(count(*) FILTER (changes_port) AS INTEGER) AS port_breaks,
       CAST(count(*) FILTER (leaves_early) AS INTEGER) AS time_breaks
FROM steps
GROUP BY 1
