SELECT report_id, any_value(meter_id) AS meter_id, max(ts) FILTER (kind = 'report') AS reported_at,
       max(fault_type) FILTER (kind = 'report') AS fault_type,
       CASE WHEN bool_or(kind = 'resolve') THEN 'Resolved' ELSE 'Pending' END AS status,
       max(ts) FILTER (kind = 'resolve') AS resolved_at, bool_or(kind = 'acknowledge') AS consumer_ack
FROM replayed_actions
WHERE report_id IS NOT NULL
GROUP BY report_id
