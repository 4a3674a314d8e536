SELECT meter_id, first(current_load ORDER BY ts DESC, reading_id DESC) AS load_text,
       round(100 * sum(count(*) FILTER (status = 'Normal')) OVER () / sum(count(*)) OVER ())::INT AS efficiency_pct,
       count(*) AS streamed_readings, count(*) AS total_events, avg(coalesce(load_kw, 0)) AS avg_load,
       coalesce(first(status ORDER BY ts DESC, reading_id DESC), 'Normal') AS newest_status,
       count(*) FILTER (status = 'Theft') AS unread_alerts,
       min(place) FILTER (status IN ('Theft', 'Fault')) AS archive_position
FROM (
    SELECT *, row_number() OVER (PARTITION BY status IN ('Theft', 'Fault') ORDER BY ts DESC, reading_id DESC) AS place
    FROM metered_readings
)
GROUP BY meter_id
