SELECT meter_id, month_start, coalesce(c.units::DOUBLE, s.units) AS units,
       coalesce(trunc(c.units * 35)::BIGINT, amount) AS amount, is_paid, theft_risk,
       CASE WHEN c.units IS NULL THEN 'kept' WHEN usage_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM statements_in_force s
FULL JOIN (
    SELECT meter_id, date_trunc('month', timezone('UTC', period_end))::DATE AS month_start, sum(units) AS units
    FROM periods
    WHERE NOT rejected
    GROUP BY 1, 2
) c USING (meter_id, month_start)
