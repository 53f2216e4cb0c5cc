"""DuckDB reference SQL for the flight queries."""

from millrace.plans.sql import integer_sql

_DELAY = integer_sql("delay")
_DISTANCE = integer_sql("distance")

_FLIGHTS_CTE = f"""
WITH RECURSIVE listed AS (
    SELECT iata, city, state_code, country FROM airports WHERE iata <> ''
    QUALIFY row_number() OVER (
        PARTITION BY iata ORDER BY city NULLS LAST, state_code NULLS LAST, country NULLS FIRST) = 1
), flights AS (
    SELECT dep_date, {_DELAY} AS delay, {_DISTANCE} AS distance, origin AS src, destination AS dst,
           o.city AS city_src, o.state_code AS state_src, d.city AS city_dst, d.state_code AS state_dst
    FROM departure_delays JOIN listed o ON o.iata = origin JOIN listed d ON d.iata = destination
), vertices AS (
    SELECT iata AS id, city, state_code AS state, country FROM listed
    WHERE iata IN (SELECT unnest([origin, destination]) FROM departure_delays)
), degrees AS (
    SELECT iata, in_degree, out_degree
    FROM (SELECT dst AS iata, count(*) AS in_degree FROM flights GROUP BY ALL)
    FULL JOIN (SELECT src AS iata, count(*) AS out_degree FROM flights GROUP BY ALL) USING (iata)
)"""

FLIGHT_EDGES_WITHOUT_IDS = f"""{_FLIGHTS_CTE}
SELECT CASE WHEN regexp_full_match(dep_date, '[0-9]{{3,4}}([01][0-9]|2[0-3])[0-5][0-9]')
            THEN TRY_CAST(regexp_replace(lpad(dep_date, 8, '0'), '(..)(..)(..)(..)', '2014-\\1-\\2 \\3:\\4:00')
                          AS TIMESTAMP) END AS local_time,
       * EXCLUDE (dep_date)
FROM flights"""

FLIGHT_GRAPH_VERTICES = f"{_FLIGHTS_CTE} SELECT * FROM vertices"

FLIGHT_DELAY_SUMMARY = f"""{_FLIGHTS_CTE}
SELECT (SELECT count(*) FROM vertices) AS n_airports, count(*) AS n_flights,
       count(*) FILTER (delay <= 0) AS n_on_time, count(*) FILTER (delay > 0) AS n_delayed,
       max(delay) AS max_delay
FROM flights"""

LONG_DELAYS_FROM_ORIGIN = f"""{_FLIGHTS_CTE}
SELECT dep_date, delay, dst, city_dst, state_dst FROM flights WHERE src = 'SEA' AND delay > 100"""

AIRPORT_DEGREES = f"{_FLIGHTS_CTE} SELECT * FROM degrees"

TRANSFER_HUBS = f"""{_FLIGHTS_CTE}
SELECT iata, city, in_degree / out_degree AS degree_ratio,
       row_number() OVER (ORDER BY in_degree / out_degree, iata)::INTEGER AS place
FROM degrees JOIN listed USING (iata)
WHERE in_degree / out_degree BETWEEN 0.9 AND 1.1
QUALIFY place <= 10"""

TOP_ROUTES = f"""{_FLIGHTS_CTE}
SELECT *, row_number() OVER (ORDER BY trips DESC, src, dst)::INTEGER AS place
FROM (SELECT src, dst, count(delay) AS trips FROM flights GROUP BY ALL)
QUALIFY place <= 20"""

DIRECT_FLIGHTS = f"""{_FLIGHTS_CTE}
SELECT src, city_src, dep_date, delay, dst, city_dst FROM flights WHERE src = 'SEA' AND dst = 'SFO'"""

SHORTEST_ROUTE_PATHS = f"""{_FLIGHTS_CTE}, legs AS (
    SELECT src, dst, count(*)::DOUBLE AS n FROM flights GROUP BY ALL
), waves(hops, frontier, seen) AS (
    SELECT 0, ['SEA'], ['SEA']
    UNION ALL
    SELECT hops + 1, list(DISTINCT dst), seen || list(DISTINCT dst)
    FROM waves JOIN legs ON list_contains(frontier, src) AND NOT list_contains(seen, dst)
    GROUP BY hops, seen
), distances AS (
    SELECT unnest(frontier) AS iata, hops FROM waves
), paths(dst, route, hops, n_itineraries) AS (
    SELECT 'SEA', 'SEA', 0, 1::DOUBLE
    UNION ALL
    SELECT legs.dst, route || '>' || legs.dst, distances.hops, n_itineraries * n
    FROM paths JOIN legs ON legs.src = paths.dst
    JOIN distances ON distances.iata = legs.dst AND distances.hops = paths.hops + 1
)
SELECT * FROM paths WHERE hops > 0"""

STATE_DELAY_REPORT = f"""{_FLIGHTS_CTE}
SELECT state_src, state_dst, count(*) AS n_flights, count(*) FILTER (delay > 0) AS n_delayed,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM flights GROUP BY ALL"""

FLIGHTS_WITH_ORIGIN_STATE = "SELECT origin, dep_date, state_code FROM departure_delays JOIN airports ON origin = iata"

ROUTE_TOTAL_DELAY = f"""
SELECT count(*) AS n_flights, sum({_DELAY})::BIGINT AS total_delay
FROM departure_delays WHERE origin = 'SEA' AND destination = 'SFO'"""

FLIGHT_NUMERIC_FEATURES = f"""
SELECT d AS delay, km AS distance, d::BIGINT * d + 3 * d::BIGINT + 6 AS delay_poly, abs(d::BIGINT) AS delay_abs,
       sign(d)::INTEGER AS delay_sign, CASE WHEN d > 100 THEN 100 ELSE d END AS delay_capped,
       d % 60 AS delay_mod_60, CASE WHEN km >= 0 THEN sqrt(km) END AS distance_root,
       km::DOUBLE * 1000 * 100 / 30.48 AS distance_feet
FROM (SELECT {_DELAY} AS d, {_DISTANCE} AS km FROM departure_delays)"""

FLIGHT_ROW_INDEX = """
SELECT row_number() OVER (ORDER BY dep_date NULLS FIRST, origin NULLS FIRST, destination NULLS FIRST,
                                   delay NULLS FIRST, distance NULLS FIRST) - 1 AS row_index,
       dep_date, origin, destination, delay, distance
FROM departure_delays"""
