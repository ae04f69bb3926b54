-- Landings that hold identical rows.
SELECT request_key, landed_at, sum(c) AS "rows", count(*) AS distinct_rows, sum(c) - count(*) AS extra_rows
FROM (SELECT *, count(*) AS c FROM offers GROUP BY ALL)
GROUP BY request_key, landed_at HAVING sum(c) > count(*)
