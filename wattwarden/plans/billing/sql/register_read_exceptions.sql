SELECT meter_id, ts, register_kwh,
       CASE WHEN meter_id IS NULL THEN 'no_meter' WHEN ts IS NULL THEN 'no_time' ELSE 'no_value' END AS reason,
       NULL::DOUBLE AS previous_reading
FROM register_reads
WHERE meter_id IS NULL OR ts IS NULL OR isfinite(register_kwh) IS NOT TRUE
UNION ALL
SELECT meter_id, period_end, current_reading, 'register_fell', previous_reading FROM periods WHERE rejected
