SELECT *, row_number() OVER (ORDER BY grid_loss DESC, city)::INT AS loss_rank
FROM (
    SELECT coalesce(city, 'Unknown') AS city, count(*) AS total_readings,
           count(*) FILTER (status = 'Normal') AS normal_count, count(*) FILTER (status = 'Theft') AS theft_count,
           count(*) FILTER (status = 'Fault') AS fault_count,
           round(100 * normal_count / total_readings)::INT AS efficiency_pct,
           coalesce(round((5 - avg(coalesce(load_kw, 0)) FILTER (status = 'Theft')) * theft_count * 720), 0)::BIGINT
               AS grid_loss
    FROM readings
    GROUP BY 1
)
