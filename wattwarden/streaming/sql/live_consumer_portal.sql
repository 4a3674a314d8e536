-- Each meter's two counts, after each of its actions.
WITH RECURSIVE figures AS (
    SELECT meter_id, ts, CASE WHEN isfinite(load_kw) THEN load_kw ELSE 0 END AS load_kw
    FROM (
        SELECT meter_id, ts, reading_id, load_kw FROM metered_readings
        UNION ALL SELECT meter_id, ts, NULL, current_load FROM meters
    )
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC NULLS LAST, reading_id DESC NULLS LAST) = 1
),
desk(meter_id, step, pending, unacknowledged) AS (
    SELECT meter_id, 0::BIGINT, count(*) FILTER (status = 'Pending'),
           count(*) FILTER (status = 'Resolved' AND consumer_ack IS NOT TRUE)
    FROM figures LEFT JOIN faults USING (meter_id)
    GROUP BY meter_id
    UNION ALL
    SELECT a.meter_id, a.step,
           CASE kind WHEN 'report' THEN greatest(pending, 1) WHEN 'resolve' THEN greatest(pending - 1, 0)
                     ELSE pending END,
           CASE kind WHEN 'resolve' THEN unacknowledged + least(pending, 1)
                     WHEN 'acknowledge' THEN greatest(unacknowledged - 1, 0) ELSE unacknowledged END
    FROM desk d JOIN fault_actions a ON a.meter_id = d.meter_id AND a.step = d.step + 1
)
SELECT meter_id, ts, load_kw, pending, unacknowledged,
       CASE WHEN pending > 0 THEN 'STATUS: PROCESSING' WHEN unacknowledged > 0 THEN 'STATUS: RESOLVED'
            WHEN load_kw = 0 THEN 'CRITICAL: NO LOAD' WHEN load_kw > 5 THEN 'SYSTEM: HIGH LOAD'
            ELSE 'REPORT POWER FAULT' END AS tile
FROM figures JOIN desk USING (meter_id)
QUALIFY step = max(step) OVER (PARTITION BY meter_id)
