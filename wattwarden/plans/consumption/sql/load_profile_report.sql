SELECT reading_date, (row_number() OVER (ORDER BY reading_date) - 1)::INT AS day_index, avg(kwh) AS mean_kwh,
       avg(kwh) FILTER (label = 0) AS normal_mean_kwh, avg(kwh) FILTER (label = 1) AS theft_mean_kwh,
       count(*) FILTER (kwh IS NULL) AS missing_cells
FROM cells
GROUP BY reading_date
