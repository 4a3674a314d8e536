SELECT meter_id, true AS archived, max(ts) AS archived_at,
       (SELECT count(*) FROM faults f WHERE f.meter_id = a.meter_id AND f.status = 'Resolved') AS hidden_reports
FROM app_actions a
WHERE kind = 'archive' AND meter_id IS NOT NULL
GROUP BY meter_id
