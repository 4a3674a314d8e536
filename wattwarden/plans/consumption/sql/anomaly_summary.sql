SELECT count(*) AS consumers, avg(mean_consumption) AS global_mean, stddev_pop(mean_consumption) AS global_std,
       count(*) FILTER (abs(z_score) > 2) AS flagged, 100 * flagged / count(*) AS flagged_pct,
       10 * count(z_score) FILTER (label = 1 AND signed_rank <= 10)::DOUBLE AS signed_precision_pct,
       10 * count(z_score) FILTER (label = 1 AND absolute_rank <= 10)::DOUBLE AS absolute_precision_pct
FROM (
    SELECT *, row_number() OVER (ORDER BY z_score DESC NULLS LAST, cons_no) AS signed_rank,
           row_number() OVER (ORDER BY abs(z_score) DESC NULLS LAST, cons_no) AS absolute_rank
    FROM scored_consumers
)
