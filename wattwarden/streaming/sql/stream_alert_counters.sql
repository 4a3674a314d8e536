SELECT CASE WHEN status IN ('Theft', 'Fault') THEN status ELSE 'Other' END AS status_group, count(*) AS alert_count,
       count(*) FILTER (opened) AS opened_count, count(*) FILTER (NOT is_read AND NOT opened) AS unread_count
FROM (
    SELECT *, EXISTS (FROM app_actions a WHERE a.kind = 'read_alert' AND a.alert_id = alerts.alert_id) AS opened
    FROM alerts
)
GROUP BY 1
