SELECT *, trunc(units * 35)::BIGINT AS bill_est
FROM (
    SELECT reading_id, meter_id, r.ts, delta_units,
           (CASE WHEN isfinite(m.units) THEN m.units::DECIMAL(20, 4) ELSE 50 END
               + sum(delta_units) OVER (PARTITION BY meter_id ORDER BY r.ts, reading_id))::DECIMAL(20, 4) AS units
    FROM metered_readings r LEFT JOIN meters m USING (meter_id)
)
