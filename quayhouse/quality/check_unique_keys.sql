SELECT 'fact_charge_lines' AS table_name, min(charge_line_key) AS first_key, max(charge_line_key) AS last_key,
       count(*) AS row_count
FROM fact_charge_lines
WHERE shipment_key IS NOT NULL OR sub_shipment_key IS NOT NULL OR invoice_key IS NOT NULL
GROUP BY shipment_key, sub_shipment_key, invoice_key, display_sequence, charge_code
HAVING count(*) > 1
UNION ALL
SELECT 'fact_sub_shipments', min(sub_shipment_key), max(sub_shipment_key), count(*)
FROM fact_sub_shipments
WHERE shipment_key IS NOT NULL AND waybill_number IS NOT NULL
GROUP BY shipment_key, waybill_number
HAVING count(*) > 1
UNION ALL
SELECT 'fact_transport_legs', min(leg_key), max(leg_key), count(*)
FROM fact_transport_legs
GROUP BY shipment_key, sub_shipment_key, invoice_key, doc_source, leg_order, loading_port_key, discharge_port_key,
         transport_mode, vessel_name, voyage_no, carrier_org_key,
         est_departure_date_key, est_departure_time, act_departure_date_key, act_departure_time,
         est_arrival_date_key, est_arrival_time, act_arrival_date_key, act_arrival_time
HAVING count(*) > 1
UNION ALL
SELECT 'fact_milestones', min(milestone_key), max(milestone_key), count(*)
FROM fact_milestones
GROUP BY shipment_key, sub_shipment_key, invoice_key, doc_source, event_code, seq_no,
         estimated_date_key, estimated_time, actual_date_key, actual_time
HAVING count(*) > 1
