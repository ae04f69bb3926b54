-- Code and city of every airport.
SELECT IATA, City FROM airports
