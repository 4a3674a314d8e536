SELECT log_id, meter_id,
       row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC NULLS LAST, log_id DESC) AS list_position,
       coalesce(title, 'Incident') AS title, coalesce(description, '') AS description,
       coalesce(status, 'Normal') AS status, coalesce(is_critical, false) AS is_critical,
       coalesce(ml_confidence, 0) AS confidence,
       coalesce(strftime(timezone('UTC', ts), '%-d %b, %-I:%M %p'), 'N/A') AS time_text
FROM meter_logs
WHERE meter_id IS NOT NULL
