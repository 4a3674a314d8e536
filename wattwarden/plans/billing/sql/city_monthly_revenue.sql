SELECT coalesce(city, 'Unknown') AS city, date_trunc('month', timezone('UTC', period_end))::DATE AS month_start,
       count(*) FILTER (NOT rejected) AS bills, count(*) FILTER (rejected) AS rejected_periods,
       count(DISTINCT meter_id) FILTER (NOT rejected) AS billed_meters,
       coalesce(sum(p.units), 0)::DECIMAL(28, 2) AS units, coalesce(sum(tax_amount), 0)::DECIMAL(28, 2) AS tax_amount,
       coalesce(sum(total_bill), 0)::DECIMAL(28, 2) AS revenue
FROM periods p LEFT JOIN meters USING (meter_id)
GROUP BY 1, 2
