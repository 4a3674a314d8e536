SELECT meter_id, ts, status, reading_id, area || ', ' || city AS address, 'Warning' AS alert_type,
       status = 'Fault' AS is_read
FROM metered_readings ANTI JOIN alerts USING (meter_id, ts, status)
WHERE status IN ('Theft', 'Fault')
QUALIFY row_number() OVER (PARTITION BY meter_id, ts, status ORDER BY reading_id) = 1
