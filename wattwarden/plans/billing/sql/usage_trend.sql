SELECT meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY ts NULLS FIRST, usage_id)::INT AS bar_no, usage_id,
       coalesce(month_name, '—') AS month_name,
       least(greatest(coalesce(if(isnan(units), NULL, units), 0) / 500, 0.1), 1) AS bar_height,
       coalesce(theft_risk = 'High', false) AS high_risk
FROM (
    FROM usage_history
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC NULLS LAST, usage_id DESC) <= 3
)
