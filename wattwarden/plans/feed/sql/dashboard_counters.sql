SELECT *, unread_alerts > 0 AS has_unread, printf('%02d', active_grids) AS active_grids_text,
       printf('%02d', theft_alerts) AS theft_alerts_text, printf('%02d', fault_alerts) AS fault_alerts_text
FROM (
    SELECT (SELECT count(DISTINCT reading_id) FROM meter_readings) AS active_grids,
           (SELECT count(DISTINCT meter_id) FROM meter_readings) AS distinct_meters,
           count(*) FILTER (status = 'Theft') AS theft_alerts, count(*) FILTER (status = 'Fault') AS fault_alerts,
           count(*) FILTER (NOT is_read) AS unread_alerts
    FROM alerts
)
