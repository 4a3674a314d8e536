SELECT meter_id, count(*) AS report_count, max(resolved_at) AS latest_resolved_at,
       coalesce(replace(first(fault_type ORDER BY resolved_at DESC NULLS LAST, fault_id DESC), '_', ' '), '—')
           AS latest_type,
       row_number() OVER (ORDER BY max(resolved_at) DESC NULLS LAST, meter_id) AS list_position
FROM shown_resolved_faults
GROUP BY meter_id
