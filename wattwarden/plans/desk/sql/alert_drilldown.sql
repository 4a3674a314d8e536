SELECT alert_id, meter_id, coalesce(total_events, 0) AS total_events, coalesce(theft_events, 0) AS theft_events,
       coalesce(avg_load, 0) AS avg_load, newest.log_id AS newest_log_id, newest.title AS newest_title
FROM alerts
LEFT JOIN log_statistics USING (meter_id)
LEFT JOIN (
    FROM meter_logs QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC NULLS LAST, log_id DESC) = 1
) newest USING (meter_id)
