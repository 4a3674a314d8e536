SELECT count(DISTINCT cons_no) AS consumers, count(DISTINCT reading_date)::INT AS day_count,
       min(reading_date) AS first_day, max(reading_date) AS last_day,
       count(DISTINCT cons_no) FILTER (label = 0) AS normal_count,
       count(DISTINCT cons_no) FILTER (label = 1) AS theft_count,
       100 * theft_count / count(DISTINCT cons_no) AS theft_pct, theft_pct < 20 AS imbalanced,
       count(*) FILTER (kwh IS NULL) AS missing_cells, 100 * missing_cells / count(*) AS missing_pct,
       count(DISTINCT cons_no) FILTER (kwh IS NULL) AS consumers_with_missing,
       avg(kwh) AS mean_kwh, median(kwh) AS median_kwh, stddev_pop(kwh) AS std_kwh,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh,
       avg(kwh) FILTER (label = 0) AS normal_mean_kwh, avg(kwh) FILTER (label = 1) AS theft_mean_kwh
FROM cells
