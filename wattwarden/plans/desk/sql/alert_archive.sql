SELECT alert_id, row_number() OVER (ORDER BY ts DESC NULLS LAST, alert_id DESC) AS list_position, ts,
       coalesce(meter_id, 'Unknown') AS meter_id, coalesce(description, 'No details provided') AS description,
       coalesce(location_text, address, 'Address not found') AS address,
       CASE lower(status) WHEN 'theft' THEN 'Theft Detected' WHEN 'fault' THEN 'Fault Detected' ELSE 'Normal' END
           AS status_label
FROM alerts
