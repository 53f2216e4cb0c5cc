"""DuckDB reference SQL for the airport queries."""

AIRPORTS_IN_STATES = "SELECT city, state_code, country, iata FROM airports WHERE state_code IN ('WA', 'BC')"

AIRPORTS_ABOVE_LATITUDE = "SELECT airport_name, latitude FROM airports WHERE latitude > 40 AND NOT isnan(latitude)"

AIRPORTS_IN_COUNTRY = """
SELECT concat(airport_name, ', ', city, ', ', country) AS line FROM airports WHERE country = 'Canada'"""

AIRPORT_PAIRS = """
WITH placed AS (SELECT iata, latitude FROM airports WHERE state_code IN ('WA', 'BC') AND NOT isnan(latitude))
SELECT n.iata AS north_iata, n.latitude AS north_latitude, s.iata AS south_iata, s.latitude AS south_latitude
FROM placed n JOIN placed s ON s.latitude < n.latitude AND s.iata <> n.iata"""
