WITH present AS (
    SELECT *, least(greatest(kwh, ranked[7]), ranked[-7]) AS clipped,
           row_number() OVER (PARTITION BY cons_no ORDER BY reading_date DESC) AS days_after
    FROM cells
    JOIN (SELECT cons_no, list(kwh ORDER BY kwh) AS ranked FROM cells WHERE kwh IS NOT NULL GROUP BY cons_no)
        USING (cons_no)
    WHERE kwh IS NOT NULL
),
steps AS (
    SELECT cons_no, reading_date AS drop_date
    FROM (
        SELECT cons_no, reading_date, days_after, count(*) OVER earlier AS days_before,
               avg(clipped) OVER earlier - avg(clipped) OVER later AS fall
        FROM present
        WINDOW earlier AS (PARTITION BY cons_no ORDER BY reading_date ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW),
               later AS (PARTITION BY cons_no ORDER BY reading_date DESC ROWS UNBOUNDED PRECEDING)
    )
    WHERE days_before >= 14 AND days_after >= 14 AND fall > 0
    QUALIFY row_number() OVER (PARTITION BY cons_no ORDER BY fall * sqrt(days_before * days_after) DESC, reading_date) = 1
)
SELECT cons_no, label, drop_date,
       median(kwh) FILTER (reading_date < drop_date) AS level_before,
       median(kwh) FILTER (reading_date >= drop_date) AS level_after,
       median(kwh) FILTER (days_after <= 14) AS latest_level,
       (level_before - level_after) * 100 / level_before AS drop_pct,
       (level_before - level_after) * count(*) FILTER (reading_date >= drop_date) AS unmetered_kwh
FROM present JOIN steps USING (cons_no)
GROUP BY cons_no, label, drop_date
HAVING level_before > 0 AND (level_before - greatest(level_after, latest_level)) * 100 / level_before >= 20
