SELECT reading_id, meter_id, status, ts, 'Warning' AS alert_type, status = 'Fault' AS is_read,
       area || ', ' || city AS address
FROM readings
WHERE status IN ('Theft', 'Fault')
