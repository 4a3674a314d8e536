SELECT *, row_number() OVER (ORDER BY ts DESC, reading_id DESC) AS archive_position,
       CASE WHEN NOT is_read THEN row_number() OVER (PARTITION BY is_read ORDER BY ts DESC, reading_id DESC) END
           AS inbox_position
FROM (
    SELECT reading_id, meter_id, status, ts, status = 'Fault' OR first_read_at IS NOT NULL AS is_read, first_read_at
    FROM metered_readings
    LEFT JOIN (
        SELECT named.meter_id, named.ts, named.status, min(mark.ts) AS first_read_at
        FROM app_actions mark JOIN alerts named USING (alert_id)
        WHERE kind = 'read_alert'
        GROUP BY ALL
    ) USING (meter_id, ts, status)
    WHERE status IN ('Theft', 'Fault')
)
