SELECT fault_id, meter_id,
       row_number() OVER (PARTITION BY meter_id ORDER BY resolved_at DESC NULLS LAST, fault_id DESC) AS list_position,
       coalesce(replace(fault_type, '_', ' '), '—') AS fault_type,
       coalesce(strftime(timezone('UTC', ts), '%-d %b, %-I:%M %p'), '—') AS reported_text,
       coalesce(strftime(timezone('UTC', resolved_at), '%-d %b, %-I:%M %p'), '—') AS resolved_text
FROM shown_resolved_faults
