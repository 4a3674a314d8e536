WITH classes AS (
    SELECT class, count(*) FILTER (label = class) AS support, count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = class AND prediction = class) AS hits,
           coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (
        SELECT label, coalesce(abs(z_score) > 2, false)::INT AS prediction, unnest([0, 1]) AS class
        FROM scored_consumers
    )
    GROUP BY class
)
SELECT *, (SELECT sum(hits) / sum(support) FROM classes) AS accuracy
FROM (
    SELECT ['Normal', 'Theft'][class + 1], support, p, r, f FROM classes
    UNION ALL
    SELECT 'macro avg', sum(support)::BIGINT, avg(p), avg(r), avg(f) FROM classes
    UNION ALL
    SELECT 'weighted avg', sum(support)::BIGINT, sum(p * support) / sum(support),
           sum(r * support) / sum(support), sum(f * support) / sum(support)
    FROM classes
) lines(class_name, support, precision_score, recall_score, f1_score)
