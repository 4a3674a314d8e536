SELECT *, coalesce(abs(z_score) > 2, false) AS is_anomaly FROM scored_consumers
