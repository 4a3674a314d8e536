SELECT meter_id, coalesce(if(isnan(m.current_load), NULL, m.current_load), 0) AS current_load,
       coalesce(if(isnan(units), NULL, units), 0) AS units, coalesce(bill_est, 0) AS bill_est,
       CASE lower(status) WHEN 'theft' THEN 'red' WHEN 'fault' THEN 'orange' ELSE 'green' END AS colour,
       coalesce(area, '—') || ', ' || coalesce(city, '—') AS place,
       coalesce(strftime(timezone('UTC', ts), '%-d/%-m/%Y | %-I:%M %p'), '—') AS updated_text,
       CASE WHEN EXISTS (FROM faults f WHERE f.meter_id = m.meter_id AND f.status = 'Pending')
                THEN 'STATUS: PROCESSING'
            WHEN EXISTS (FROM faults f WHERE f.meter_id = m.meter_id AND f.status = 'Resolved'
                         AND consumer_ack IS NOT TRUE) THEN 'STATUS: RESOLVED'
            WHEN coalesce(if(isnan(m.current_load), NULL, m.current_load), 0) = 0 THEN 'CRITICAL: NO LOAD'
            WHEN m.current_load > 5 THEN 'SYSTEM: HIGH LOAD'
            ELSE 'REPORT POWER FAULT' END AS tile
FROM meters m
