WITH rarer AS (
    SELECT cons_no, list(coalesce(kwh, 0) ORDER BY reading_date) AS kwh
    FROM cells
    WHERE label = (SELECT (2 * sum(label) <= count(*))::INT FROM consumers)
    GROUP BY cons_no
)
SELECT a.cons_no,
       row_number() OVER (PARTITION BY a.cons_no ORDER BY list_distance(a.kwh, b.kwh), b.cons_no)::INT AS rank_no,
       b.cons_no AS neighbour_cons_no, list_distance(a.kwh, b.kwh) AS distance
FROM rarer a JOIN rarer b ON a.cons_no <> b.cons_no
QUALIFY rank_no <= 5
