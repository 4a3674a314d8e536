SELECT city,
       row_number() OVER (PARTITION BY city
                          ORDER BY high_risk_statements DESC, theft_alerts DESC, theft_readings DESC, meter_id)::INT
           AS rank_no,
       * EXCLUDE (city)
FROM (
    SELECT coalesce(city, 'Unknown') AS city, meter_id,
           (SELECT count(*) FROM usage_history u WHERE u.meter_id = m.meter_id AND theft_risk = 'High')
               AS high_risk_statements,
           (SELECT count(*) FROM alerts a WHERE a.meter_id = m.meter_id AND a.status = 'Theft') AS theft_alerts,
           (SELECT count(*) FROM readings r WHERE r.meter_id = m.meter_id AND r.status = 'Theft') AS theft_readings
    FROM meters m
)
WHERE high_risk_statements + theft_alerts + theft_readings > 0
QUALIFY rank_no <= 10
