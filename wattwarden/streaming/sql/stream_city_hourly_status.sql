SELECT coalesce(city, 'Unknown') AS city, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
       count(*) AS total_readings, count(*) FILTER (status = 'Normal') AS normal_count,
       count(*) FILTER (status = 'Theft') AS theft_count, count(*) FILTER (status = 'Fault') AS fault_count
FROM readings
WHERE ts IS NOT NULL
GROUP BY 1, 2
