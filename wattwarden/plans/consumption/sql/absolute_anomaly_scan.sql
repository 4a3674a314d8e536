SELECT row_number() OVER (ORDER BY abs(s.z_score) DESC, cons_no)::INT AS rank_no, cons_no, label,
       round_even(s.mean_consumption, 4) AS mean_consumption, round_even(s.z_score, 4) AS z_score,
       CASE WHEN abs(round_even(s.z_score, 4)) > 2 THEN 'Anomaly Detected' ELSE 'Normal' END AS verdict
FROM scored_consumers s
WHERE s.z_score IS NOT NULL
QUALIFY rank_no <= 10
