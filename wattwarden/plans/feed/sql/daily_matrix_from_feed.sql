SELECT meter_id, min(reading_date) AS first_day, max(reading_date) AS last_day,
       list(energy ORDER BY reading_date) AS kwh, (count(*) FILTER (energy IS NULL))::INT AS missing_days
FROM (SELECT DISTINCT meter_id FROM metered_readings)
CROSS JOIN (SELECT DISTINCT reading_date FROM metered_readings)
LEFT JOIN (
    SELECT meter_id, reading_date, sum(load_kw) * 7 / 3600 AS energy FROM metered_readings GROUP BY ALL
) USING (meter_id, reading_date)
GROUP BY meter_id
