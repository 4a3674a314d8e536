SELECT cons_no, (dense_rank() OVER (ORDER BY cons_no) - 1)::INT AS consumer_index, reading_date,
       (kwh IS NULL)::INT AS is_missing, 100 * avg((kwh IS NULL)::INT) OVER () AS total_missing_pct
FROM cells
QUALIFY consumer_index < 100
