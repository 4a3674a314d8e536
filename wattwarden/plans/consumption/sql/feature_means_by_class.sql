SELECT label, count(*) AS consumers, avg(COLUMNS(* EXCLUDE (cons_no, label)))
FROM consumers
GROUP BY label
