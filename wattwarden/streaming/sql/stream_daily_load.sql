SELECT meter_id, reading_date, count(*) AS readings, sum(load_kw) * 7 / 3600 AS kwh, max(load_kw) AS max_load
FROM metered_readings
GROUP BY meter_id, reading_date
