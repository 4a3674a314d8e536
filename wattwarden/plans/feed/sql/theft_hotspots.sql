WITH RECURSIVE hot AS (
    SELECT floor(lat * 1000)::INT AS cell_lat, floor(lng * 1000)::INT AS cell_lng, count(*) AS readings,
           count(*) FILTER (status = 'Theft') AS theft_readings
    FROM readings r
    WHERE isfinite(lat + lng) AND abs(lat) <= 90 AND abs(lng) <= 180
    GROUP BY 1, 2
    QUALIFY theft_readings * sum(count(*)) OVER () > count(*) * sum(theft_readings) OVER ()
),
reached(cell_lat, cell_lng, origin) AS (
    SELECT cell_lat, cell_lng, [cell_lat, cell_lng] FROM hot
    UNION
    SELECT h.cell_lat, h.cell_lng, origin
    FROM reached r, (VALUES (-1), (0), (1)) north(step), (VALUES (-1), (0), (1)) east(step), hot h
    WHERE h.cell_lat = r.cell_lat + north.step AND h.cell_lng = r.cell_lng + east.step
)
SELECT hot.*, origin[1] AS hotspot_lat, origin[2] AS hotspot_lng, count(*) OVER (PARTITION BY origin) AS hotspot_cells
FROM hot JOIN (SELECT cell_lat, cell_lng, min(origin) AS origin FROM reached GROUP BY ALL) USING (cell_lat, cell_lng)
