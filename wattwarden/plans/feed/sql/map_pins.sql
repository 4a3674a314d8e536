SELECT reading_id, lat, lng, CASE status WHEN 'Theft' THEN 'red' WHEN 'Fault' THEN 'orange' ELSE 'azure' END AS colour,
       'Meter: ' || coalesce(meter_id, 'Unknown') AS title, 'Load: ' || coalesce(current_load, '0') || ' kW' AS snippet
FROM readings
WHERE NOT isnan(lat) AND NOT isnan(lng)
