SELECT meter_id,
       CASE WHEN hour BETWEEN 7 AND 10 OR hour BETWEEN 18 AND 23 THEN 'peak' WHEN hour <= 5 THEN 'night' ELSE 'day' END
           AS band,
       count(*) AS readings, count(*) FILTER (status = 'Theft') AS theft_readings,
       avg(load_kw) AS mean_load, max(load_kw) AS max_load
FROM (SELECT *, hour(timezone('UTC', ts)) AS hour FROM metered_readings)
GROUP BY 1, 2
