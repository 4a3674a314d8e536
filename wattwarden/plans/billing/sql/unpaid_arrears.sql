SELECT meter_id, coalesce(city, 'Unknown') AS city, count(*) AS unpaid_months,
       coalesce(sum(amount), 0)::BIGINT AS unpaid_amount,
       coalesce(sum(amount) FILTER (theft_risk = 'High'), 0)::BIGINT AS high_risk_amount,
       min(month_start) AS oldest_unpaid_month
FROM statements_in_force LEFT JOIN meters USING (meter_id)
WHERE is_paid IS NOT TRUE
GROUP BY 1, 2
