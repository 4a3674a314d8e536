SELECT meter_id, coalesce(total_events, 0) AS total_events, coalesce(theft_events, 0) AS theft_events,
       coalesce(avg_load, 0) AS avg_load, CASE WHEN total_events > 0 THEN 'Active' ELSE 'Offline' END AS meter_state
FROM meters FULL JOIN log_statistics USING (meter_id)
