SELECT label, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS row_pct FROM consumers GROUP BY label
