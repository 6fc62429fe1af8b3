WITH ports AS (
    SELECT port.code_key, country.code
    FROM dim_codes AS port JOIN dim_codes AS country ON country.code_key = port.country_key
), units AS (
    SELECT code_key,
           CAST(CASE code WHEN 'KG' THEN 1 WHEN 'LB' THEN 0.45359237 WHEN 'T' THEN 1000 END AS DECIMAL(19,8)) AS kg
    FROM dim_codes
), converted AS (
    SELECT origin.code AS origin_country, destination.code AS destination_country, service.code AS service_level,
           is_hazardous, container_count, total_weight * weight_unit.kg AS cargo, co2e * co2e_unit.kg AS emitted
    FROM fact_shipments
    LEFT JOIN ports AS origin ON origin.code_key = loading_port_key
    LEFT JOIN ports AS destination ON destination.code_key = discharge_port_key
    LEFT JOIN dim_codes AS service ON service.code_key = service_level_key
    LEFT JOIN units AS weight_unit ON weight_unit.code_key = weight_unit_key
    LEFT JOIN units AS co2e_unit ON co2e_unit.code_key = co2e_unit_key
)
SELECT origin_country, destination_country, service_level, count(*) AS shipments,
       count(*) FILTER (is_hazardous) AS hazardous, CAST(sum(container_count) AS BIGINT) AS containers,
       CAST(sum(cargo) AS DOUBLE) AS weight_kg, CAST(sum(emitted) AS DOUBLE) AS co2e_kg,
       1000 * CAST(sum(emitted) FILTER (cargo IS NOT NULL) AS DOUBLE)
           / CAST(nullif(sum(cargo) FILTER (emitted IS NOT NULL), 0) AS DOUBLE) AS co2e_per_tonne
FROM converted
GROUP BY 1, 2, 3
