SELECT *, trunc(units * 35)::BIGINT AS bill_est
FROM (
    SELECT meter_id, count(*) AS reading_rows, count(*) AS log_rows,
           count(*) FILTER (r.status = 'Theft') AS critical_logs,
           count(*) FILTER (r.status IN ('Theft', 'Fault')) AS alert_rows, max(r.ts) AS last_ts,
           (max(CASE WHEN isfinite(m.units) THEN m.units::DECIMAL(20, 4) ELSE 50 END)
               + sum(delta_units))::DECIMAL(20, 4) AS units
    FROM metered_readings r LEFT JOIN meters m USING (meter_id)
    GROUP BY meter_id
)
