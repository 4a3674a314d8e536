-- Each meter's pending faults, oldest first, after each of its actions.
WITH RECURSIVE desk(meter_id, step, pending) AS (
    SELECT meter_id, 0::BIGINT,
           coalesce(list({origin: 'stored', id: fault_id} ORDER BY ts NULLS FIRST, fault_id)
                        FILTER (status = 'Pending'), [])
    FROM (SELECT DISTINCT meter_id FROM fault_actions) LEFT JOIN faults USING (meter_id)
    GROUP BY meter_id
    UNION ALL
    SELECT a.meter_id, a.step,
           CASE WHEN kind = 'report' AND len(pending) = 0 THEN [{origin: 'new', id: action_id}]
                WHEN kind = 'resolve' THEN pending[2:] ELSE pending END
    FROM desk d JOIN fault_actions a ON a.meter_id = d.meter_id AND a.step = d.step + 1
)
SELECT action_id, a.meter_id, ts, report_text, fault_type,
       pending[1].origin AS pending_origin, pending[1].id AS pending_fault_id
FROM desk d JOIN fault_actions a ON a.meter_id = d.meter_id AND a.step = d.step + 1
WHERE kind = 'report' AND len(pending) > 0
