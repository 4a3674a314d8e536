SELECT meter_id, status, first(reading_id ORDER BY place) AS first_reading_id, min(ts) AS started_at,
       max(ts) AS ended_at, count(*) AS readings, last(next_ts ORDER BY place) AS next_reading_at
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY meter_id ORDER BY place) AS episode
    FROM (
        SELECT *, row_number() OVER w AS place, status IS DISTINCT FROM lag(status) OVER w AS starts,
               lead(ts) OVER w AS next_ts
        FROM metered_readings
        WINDOW w AS (PARTITION BY meter_id ORDER BY ts, reading_id)
    )
)
WHERE status IN ('Theft', 'Fault')
GROUP BY meter_id, status, episode
