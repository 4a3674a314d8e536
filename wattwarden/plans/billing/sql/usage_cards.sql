SELECT usage_id, meter_id,
       row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC NULLS LAST, usage_id DESC) AS list_position,
       coalesce(period_label, month_name, '—') AS caption, coalesce(if(isnan(units), NULL, units), 0) AS units,
       coalesce(amount, 0) AS amount, coalesce(confidence, 0) AS confidence,
       CASE WHEN is_paid THEN 'Paid' ELSE 'Unpaid' END AS paid_label,
       CASE WHEN theft_risk = 'High' THEN 'HIGH RISK' ELSE 'LOW RISK' END AS risk_label
FROM usage_history
