WITH history AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts NULLS FIRST, reading_id NULLS FIRST) AS place
    FROM (
        SELECT meter_id, ts, reading_id, coalesce(load_kw, 0) AS load_kw, status, lat, lng, delta_units
        FROM metered_readings
        UNION ALL
        SELECT meter_id, ts, NULL, if(isnan(current_load), NULL, current_load), status, lat, lng, NULL FROM meters
    )
),
folded AS (
    SELECT meter_id, last(load_kw ORDER BY place) AS current_load, sum(delta_units) AS added,
           last(status ORDER BY place) FILTER (status IS NOT NULL) AS status,
           last(lat ORDER BY place) FILTER (NOT isnan(lat)) AS lat,
           last(lng ORDER BY place) FILTER (NOT isnan(lng)) AS lng, last(ts ORDER BY place) AS ts
    FROM history
    GROUP BY meter_id
)
SELECT meter_id, current_load, coalesce(total::DOUBLE, if(isnan(units), NULL, units)) AS units,
       coalesce(trunc(total * 35)::BIGINT, bill_est) AS bill_est, status, area, city, lat, lng, ts
FROM (
    SELECT f.*, units, bill_est, area, city,
           CASE WHEN isfinite(units) THEN units::DECIMAL(20, 4) ELSE 50 END + added AS total
    FROM folded f LEFT JOIN meters USING (meter_id)
)
