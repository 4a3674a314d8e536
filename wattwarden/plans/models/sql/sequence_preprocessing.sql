SELECT cons_no, label, list([scaled] ORDER BY reading_date) AS features
FROM (
    SELECT cons_no, label, reading_date,
           coalesce((cell - min(cell) OVER w) / nullif(max(cell) OVER w - min(cell) OVER w, 0), 0) AS scaled
    FROM (SELECT *, coalesce(kwh, 0) AS cell FROM cells)
    WINDOW w AS (PARTITION BY reading_date)
)
GROUP BY cons_no, label
