SELECT alert_id, row_number() OVER (ORDER BY ts DESC NULLS LAST, alert_id DESC) AS list_position, ts,
       coalesce(meter_id, 'Unknown') AS meter_id, coalesce(description, 'No details provided') AS description,
       coalesce(alert_type, 'Warning') AS alert_type,
       CASE alert_type WHEN 'Critical' THEN 'red' ELSE 'orange' END AS colour
FROM alerts
WHERE NOT is_read AND NOT EXISTS (FROM app_actions a WHERE a.kind = 'read_alert' AND a.alert_id = alerts.alert_id)
