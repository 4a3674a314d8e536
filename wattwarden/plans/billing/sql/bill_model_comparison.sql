SELECT meter_id, count(*) AS periods, sum(p.units)::DECIMAL(28, 2) AS units,
       sum(total_bill)::DECIMAL(28, 2) AS tariff_total, sum(trunc(p.units * 35))::BIGINT AS flat_total,
       (tariff_total - flat_total)::DECIMAL(28, 2) AS shortfall
FROM periods p
WHERE NOT rejected
GROUP BY meter_id
