SELECT meter_id, reading_id, ts, status, coalesce(load_kw, 0) AS load_kw,
       if(isnan(lat), NULL, lat) AS lat, if(isnan(lng), NULL, lng) AS lng,
       CASE status WHEN 'Theft' THEN 'red' WHEN 'Fault' THEN 'orange' ELSE 'azure' END AS colour
FROM metered_readings
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, reading_id DESC) = 1
