SELECT meter_id, count(*) AS readings, max(ts) AS last_ts, (50 + sum(delta_units))::DECIMAL(20, 4) AS units,
       trunc(units * 35)::BIGINT AS bill_est
FROM metered_readings
GROUP BY meter_id
