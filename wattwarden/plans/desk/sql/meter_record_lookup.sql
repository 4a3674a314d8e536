WITH requests AS (SELECT DISTINCT trim(meter_id, ' ') AS meter_id FROM app_users WHERE trim(meter_id, ' ') <> '')
SELECT meter_id, record_kind,
       row_number() OVER (PARTITION BY meter_id, record_kind ORDER BY ts DESC NULLS LAST, record_id DESC)
           AS list_position,
       record_id, ts, status
FROM requests
JOIN (
    SELECT meter_id, 'log' AS record_kind, log_id AS record_id, ts, status FROM meter_logs
    UNION ALL SELECT meter_id, 'fault', fault_id, ts, status FROM faults
    UNION ALL SELECT meter_id, 'statement', usage_id, ts, theft_risk FROM usage_history
    UNION ALL SELECT meter_id, 'meter', NULL, ts, status FROM meters
    UNION ALL SELECT meter_id, 'not_found', NULL, NULL, NULL FROM requests ANTI JOIN meters USING (meter_id)
) USING (meter_id)
