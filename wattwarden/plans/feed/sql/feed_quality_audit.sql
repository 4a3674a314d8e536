SELECT timezone('UTC', received_at)::DATE AS received_date, sum(deliveries)::BIGINT AS delivered_rows,
       count(*) AS readings, count(*) FILTER (r.meter_id IS NULL) AS no_meter,
       count(r.meter_id) - count(m.meter_id) AS unregistered, count(*) FILTER (r.ts IS NULL) AS no_time,
       count(*) FILTER (load_kw IS NULL) AS bad_load,
       count(*) FILTER (r.status IS NULL OR r.status NOT IN ('Normal', 'Theft', 'Fault')) AS unknown_status,
       count(*) FILTER (coalesce(isnan(r.lat), true) OR coalesce(isnan(r.lng), true)) AS no_position,
       count(*) FILTER (epoch_us(received_at) - epoch_us(r.ts) > 3600000000) AS late_readings
FROM readings r
JOIN (SELECT reading_id, count(*) AS deliveries FROM meter_readings GROUP BY reading_id) USING (reading_id)
LEFT JOIN meters m ON m.meter_id = r.meter_id
GROUP BY 1
