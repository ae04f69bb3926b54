-- One airport code per place name (tokens of the city joined by spaces).
SELECT array_to_string(list_transform(regexp_extract_all(City, '[\p{L}\p{N}]+'), lambda t: lower(t)), ' ') AS place,
       min(IATA) AS code, count(*) AS n_airports
FROM airports WHERE City IS NOT NULL GROUP BY 1
