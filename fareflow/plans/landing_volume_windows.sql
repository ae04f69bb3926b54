-- Files, valid files, offers and distinct file names landed per UTC hour.
WITH f AS (
  SELECT file_name, landed_at, CASE WHEN coalesce(json_valid(content), false) THEN content ELSE 'null' END AS jc
  FROM offer_files
), v AS (
  SELECT file_name, date_trunc('hour', timezone('UTC', landed_at)) AS window_start,
         json_type(jc) = 'ARRAY'
           AND len(list_filter(CAST(json_extract(CASE WHEN json_type(jc) = 'ARRAY' THEN jc ELSE '[]' END, '$[*]') AS JSON[]),
                               lambda e: json_type(e) <> 'OBJECT')) = 0 AS valid,
         json_array_length(CASE WHEN json_type(jc) = 'ARRAY' THEN jc ELSE '[]' END) AS n
  FROM f
)
SELECT window_start, count(*) AS files, count(*) FILTER (WHERE valid) AS valid_files,
       coalesce(sum(n) FILTER (WHERE valid), 0) AS offers, count(DISTINCT file_name) AS distinct_keys
FROM v GROUP BY window_start
