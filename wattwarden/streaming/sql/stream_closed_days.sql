SELECT meter_id, reading_date, count(*) AS readings, sum(load_kw) * 7 / 3600 AS kwh
FROM metered_readings
WHERE timezone('UTC', received_at) < reading_date + 2
  AND reading_date + 2 <= (SELECT timezone('UTC', max(received_at)) FROM meter_readings)
GROUP BY meter_id, reading_date
