SELECT alert_id, meter_id, status, ts, CASE WHEN first_read_at IS NULL THEN a.is_read ELSE true END AS is_read,
       first_read_at, first_read_at IS NOT NULL AND a.is_read IS NOT TRUE AS changed
FROM alerts a
LEFT JOIN (
    SELECT alert_id, min(ts) AS first_read_at FROM app_actions WHERE kind = 'read_alert' GROUP BY alert_id
) USING (alert_id)
