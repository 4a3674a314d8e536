SELECT *, CASE WHEN load_kw = 0 THEN 'NO_LOAD' WHEN load_kw > 5 THEN 'HIGH_LOAD'
               WHEN load_kw IS NOT NULL THEN 'POWER_FAULT' END AS measured_type,
       reported_type = measured_type AS confirmed
FROM (
    SELECT action_id, a.meter_id, fault_type AS reported_type, reading_id,
           CASE WHEN reading_id IS NOT NULL THEN coalesce(r.load_kw, 0) END AS load_kw
    FROM fault_actions a LEFT JOIN metered_readings r ON r.meter_id = a.meter_id AND r.ts <= a.ts
    WHERE kind = 'report'
    QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY r.ts DESC, reading_id DESC) = 1
)
