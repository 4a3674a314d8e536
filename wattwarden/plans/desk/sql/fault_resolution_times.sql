SELECT coalesce(city, 'Unknown') AS city, coalesce(fault_type, 'Unknown') AS fault_type, count(*) AS reports,
       count(*) FILTER (f.status = 'Pending') AS pending_reports,
       count(*) FILTER (f.status = 'Resolved') AS resolved_reports, count(hours) AS timed_reports,
       avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT *, CASE WHEN status = 'Resolved' AND resolved_at >= ts
                   THEN (epoch_us(resolved_at) - epoch_us(ts)) / 3.6e9 END AS hours
    FROM faults
) f
LEFT JOIN meters USING (meter_id)
GROUP BY 1, 2
