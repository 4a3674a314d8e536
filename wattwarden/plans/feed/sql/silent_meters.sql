SELECT meter_id, city, last_heard_at, silence // 3600000000 AS silent_hours,
       EXISTS (FROM faults f WHERE f.meter_id = m.meter_id AND f.status = 'Pending') AS has_pending
FROM meters m
LEFT JOIN (
    SELECT meter_id, max(received_at) AS last_heard_at,
           epoch_us(max(max(received_at)) OVER ()) - epoch_us(max(received_at)) AS silence
    FROM meter_readings
    GROUP BY meter_id
) USING (meter_id)
WHERE silence IS NULL OR silence > 168 * 3600000000
