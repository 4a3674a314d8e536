-- A fault is known by its age within its meter; those added by actions are younger than all stored ones.
WITH RECURSIVE stored AS (
    SELECT *, -row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC NULLS LAST, fault_id DESC) AS age FROM faults
),
desk(meter_id, step, target, pending, unmarked, marked_early) AS (
    SELECT meter_id, 0::BIGINT, NULL::BIGINT,
           coalesce(list(age ORDER BY age) FILTER (status = 'Pending'), []),
           coalesce(list(age ORDER BY age) FILTER (status = 'Resolved' AND consumer_ack IS NOT TRUE), []),
           coalesce(list(age) FILTER (status = 'Pending' AND consumer_ack), [])
    FROM (SELECT DISTINCT meter_id FROM fault_actions) LEFT JOIN stored USING (meter_id)
    GROUP BY meter_id
    UNION ALL
    SELECT a.meter_id, a.step,
           CASE kind WHEN 'report' THEN CASE WHEN len(pending) = 0 THEN a.step END
                     WHEN 'resolve' THEN pending[1] ELSE unmarked[1] END,
           CASE WHEN kind = 'report' AND len(pending) = 0 THEN [a.step]
                WHEN kind = 'resolve' THEN pending[2:] ELSE pending END,
           CASE WHEN kind = 'resolve' AND NOT list_contains(marked_early, pending[1])
                    THEN list_sort(list_append(unmarked, pending[1]))
                WHEN kind = 'acknowledge' THEN unmarked[2:] ELSE unmarked END,
           marked_early
    FROM desk d JOIN fault_actions a ON a.meter_id = d.meter_id AND a.step = d.step + 1
),
effects AS (SELECT a.*, target AS age FROM desk JOIN fault_actions a USING (meter_id, step) WHERE target IS NOT NULL)
SELECT origin, fault_id, meter_id, f.ts, CASE WHEN closing.ts IS NULL THEN status ELSE 'Resolved' END AS status,
       f.fault_type, coalesce(closing.ts, resolved_at) AS resolved_at,
       CASE WHEN closing.ts IS NULL THEN resolved_by ELSE 'Admin' END AS resolved_by,
       CASE WHEN mark.ts IS NULL THEN consumer_ack ELSE true END AS consumer_ack
FROM (
    SELECT 'stored' AS origin, * FROM stored
    UNION ALL BY NAME
    SELECT 'new' AS origin, action_id AS fault_id, meter_id, ts, 'Pending' AS status, fault_type, age
    FROM effects WHERE kind = 'report'
) f
LEFT JOIN (FROM effects WHERE kind = 'resolve') closing USING (meter_id, age)
LEFT JOIN (FROM effects WHERE kind = 'acknowledge') mark USING (meter_id, age)
