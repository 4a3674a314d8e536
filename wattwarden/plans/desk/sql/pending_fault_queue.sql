SELECT fault_id, coalesce(meter_id, '—') AS meter_id, coalesce(description, '—') AS description,
       coalesce(replace(fault_type, '_', ' '), '—') AS fault_type, ts AS reported_at,
       coalesce(strftime(timezone('UTC', ts), '%-d %b, %-I:%M %p'), '—') AS reported_text
FROM faults
WHERE status = 'Pending'
