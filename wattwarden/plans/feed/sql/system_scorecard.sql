SELECT count(*) AS total_readings, count(*) FILTER (status = 'Normal') AS normal_count,
       count(*) FILTER (status = 'Theft') AS theft_count, count(*) FILTER (status = 'Fault') AS fault_count,
       coalesce(round(100 * normal_count / nullif(total_readings, 0)), 0)::INT AS efficiency_pct,
       coalesce(round((5 - avg(coalesce(load_kw, 0)) FILTER (status = 'Theft')) * theft_count * 720), 0)::BIGINT
           AS grid_loss,
       grid_loss > 0 AS loss_detected,
       (SELECT count(*) FROM alerts WHERE status = 'Theft') AS active_cases,
       coalesce((SELECT total_revenue FROM grid_metrics WHERE doc_id = 'current_metrics'), 0) AS total_revenue,
       coalesce((SELECT last_month_eff FROM grid_metrics WHERE doc_id = 'overall_metrics'), 62) AS last_month_eff
FROM readings
