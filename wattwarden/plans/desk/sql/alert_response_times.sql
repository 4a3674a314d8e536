SELECT timezone('UTC', ts)::DATE AS alert_date, count(*) AS alert_count, count(seconds) AS opened_count,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (
    SELECT ts, (SELECT (epoch_us(min(a.ts)) - epoch_us(alerts.ts)) / 1e6 FROM app_actions a
                WHERE a.kind = 'read_alert' AND a.alert_id = alerts.alert_id AND a.ts >= alerts.ts) AS seconds
    FROM alerts
    WHERE status = 'Theft' AND ts IS NOT NULL AND NOT is_read
)
GROUP BY 1
