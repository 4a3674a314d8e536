WITH RECURSIVE passes AS (
    SELECT 1 AS pass, cons_no, mean_consumption, z_score FROM scored_consumers WHERE z_score IS NOT NULL
    UNION ALL
    SELECT pass + 1, cons_no, mean_consumption,
           (mean_consumption - avg(mean_consumption) OVER ())
               / coalesce(nullif(stddev_pop(mean_consumption) OVER (), 0), 1)
    FROM passes
    WHERE pass < 10 AND abs(z_score) <= 2
)
-- Once a pass flags nobody, further ones only repeat its scores.
SELECT cons_no, mean_consumption, CASE WHEN abs(z_score) > 2 THEN pass END AS flagged_round, z_score
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY cons_no)
