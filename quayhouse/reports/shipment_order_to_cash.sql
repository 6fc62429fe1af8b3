WITH days AS (
    SELECT CAST(strftime(moment, '%Y%m%d') AS INT) AS date_key, CAST(moment AS DATE) AS day
    FROM generate_series(DATE '2000-01-01', DATE '2040-12-31', INTERVAL 1 DAY) AS days(moment)
), milestones AS (
    SELECT shipment_key, event_code AS code, date_key
    FROM fact_milestones LEFT JOIN days ON date_key = actual_date_key
    WHERE sub_shipment_key IS NULL AND invoice_key IS NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_key, event_code ORDER BY milestone_key DESC) = 1
), preferred AS (
    SELECT * FROM fact_transport_legs WHERE sub_shipment_key IS NULL AND invoice_key IS NULL
    QUALIFY rank() OVER (PARTITION BY shipment_key ORDER BY doc_source IS DISTINCT FROM 'CSL') = 1
), legs AS (
    SELECT shipment_key, leg_order, leg_key, departure.date_key AS departed, arrival.date_key AS arrived
    FROM preferred
    LEFT JOIN days AS departure ON departure.date_key = act_departure_date_key
    LEFT JOIN days AS arrival ON arrival.date_key = act_arrival_date_key
    WHERE leg_order IS NOT NULL
), invoices AS (
    SELECT job_number, outstanding, date_key AS invoiced,
           (SELECT max(date_key) FROM fact_charge_lines AS line JOIN days ON date_key = paid_date_key
            WHERE line.invoice_key = invoice.invoice_key AND shipment_key IS NULL AND sub_shipment_key IS NULL) AS paid
    FROM fact_invoices AS invoice LEFT JOIN days ON date_key = transaction_date_key
    WHERE job_type = 'ForwardingShipment' AND is_cancelled IS NOT TRUE
), stages AS (
    SELECT shipment_ref,
           (SELECT date_key FROM milestones WHERE shipment_key = s.shipment_key AND code = 'BKD') AS booked_date_key,
           (SELECT departed FROM legs WHERE shipment_key = s.shipment_key
            ORDER BY leg_order, leg_key DESC LIMIT 1) AS departed_date_key,
           (SELECT arrived FROM legs WHERE shipment_key = s.shipment_key
            ORDER BY leg_order DESC, leg_key DESC LIMIT 1) AS arrived_date_key,
           (SELECT date_key FROM milestones WHERE shipment_key = s.shipment_key AND code = 'DLV') AS delivered_date_key,
           (SELECT min(invoiced) FROM invoices WHERE job_number = shipment_ref) AS invoiced_date_key,
           (SELECT if(count_if(outstanding IS DISTINCT FROM 0) = 0, max(paid), NULL)
            FROM invoices WHERE job_number = shipment_ref) AS paid_date_key
    FROM fact_shipments AS s
)
SELECT *,
       CASE WHEN paid_date_key > 0 THEN 'paid' WHEN invoiced_date_key > 0 THEN 'invoiced'
            WHEN delivered_date_key > 0 THEN 'delivered' WHEN arrived_date_key > 0 THEN 'arrived'
            WHEN departed_date_key > 0 THEN 'departed' WHEN booked_date_key > 0 THEN 'booked' END AS stage,
       CAST((SELECT day FROM days WHERE date_key = invoiced_date_key)
            - (SELECT day FROM days WHERE date_key = delivered_date_key) AS INT) AS days_to_invoice,
       CAST((SELECT day FROM days WHERE date_key = paid_date_key)
            - (SELECT day FROM days WHERE date_key = booked_date_key) AS INT) AS days_to_cash
FROM stages
