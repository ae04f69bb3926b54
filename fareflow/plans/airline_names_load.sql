-- The airline dimension, every value as literal text.
SELECT Airline_name, IATA FROM airlines
