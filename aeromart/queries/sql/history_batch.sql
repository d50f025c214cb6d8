-- uses: listed_readings
-- What a load of all history merges.
SELECT * FROM listed_readings WHERE day BETWEEN '2020-01-01' AND '2026-03-12'
