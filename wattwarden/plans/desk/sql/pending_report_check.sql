SELECT meter_id, count(fault_id) AS pending_reports, pending_reports >= 1 AS has_pending,
       pending_reports >= 2 AS has_duplicates, first(fault_id ORDER BY ts NULLS FIRST, fault_id) AS oldest_pending_id
FROM (SELECT meter_id FROM meters UNION SELECT meter_id FROM faults WHERE meter_id IS NOT NULL)
LEFT JOIN (FROM faults WHERE status = 'Pending') USING (meter_id)
GROUP BY meter_id
