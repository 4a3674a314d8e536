SELECT threshold,
       count(*) FILTER (label = 0 AND NOT flagged) AS tn, count(*) FILTER (label = 0 AND flagged) AS fp,
       count(*) FILTER (label = 1 AND NOT flagged) AS fn, count(*) FILTER (label = 1 AND flagged) AS tp,
       100 * (tn + tp) / count(*) AS accuracy_pct, 100 * fp / nullif(fp + tn, 0) AS false_positive_pct,
       100 * fn / nullif(fn + tp, 0) AS false_negative_pct
FROM (
    SELECT *, coalesce(abs(z_score) > threshold, false) AS flagged
    FROM (SELECT *, unnest([1, 2, 3]) AS threshold FROM scored_consumers)
)
GROUP BY threshold
