SELECT *, efficiency_pct - previous_pct AS change_points
FROM (
    SELECT *, coalesce(lag(efficiency_pct) OVER (ORDER BY month_start),
                       (SELECT last_month_eff FROM grid_metrics WHERE doc_id = 'overall_metrics'), 62) AS previous_pct
    FROM (
        SELECT date_trunc('month', reading_date)::DATE AS month_start, count(*) AS total_readings,
               round(100 * count(*) FILTER (status = 'Normal') / count(*))::INT AS efficiency_pct
        FROM readings
        WHERE ts IS NOT NULL
        GROUP BY 1
    )
)
