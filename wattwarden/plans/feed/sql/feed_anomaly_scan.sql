SELECT *, (mean_load - avg(mean_load) OVER w) / coalesce(nullif(stddev_pop(mean_load) OVER w, 0), 1) AS z_score,
       abs(z_score) > 2 AS is_anomaly
FROM (
    SELECT meter_id, coalesce(m.city, 'Unknown') AS city, avg(load_kw) AS mean_load
    FROM metered_readings LEFT JOIN meters m USING (meter_id)
    WHERE load_kw IS NOT NULL
    GROUP BY 1, 2
)
WINDOW w AS (PARTITION BY city)
