"""Reference SQL (DuckDB dialect) for the stop-table, ridership and scan jobs.

Each constant states over the raw tables (``stops``, ``ridership_seed``,
``ridership_curve``, ``transit_log``) what the same-named job returns. The
Avro-decoding jobs have no entry here; their tests replay the log in Python.
"""

_ASSIGNED = """assigned AS (
  SELECT stop_id, station_id, station_name, "order",
         CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' ELSE '' END AS line
  FROM stops
)"""

_MEMBERSHIP = """membership AS (
  SELECT 'red' AS line, stop_id, station_id, station_name, "order" FROM stops WHERE red
  UNION ALL SELECT 'blue', stop_id, station_id, station_name, "order" FROM stops WHERE blue
  UNION ALL SELECT 'green', stop_id, station_id, station_name, "order" FROM stops WHERE green
)"""

_LINE_STATIONS = f"""{_MEMBERSHIP},
line_stations AS (
  SELECT line, station_id, stop_id, station_name, "order" FROM (
    SELECT *, row_number() OVER (PARTITION BY line, station_id
                                 ORDER BY "order" NULLS LAST, stop_id) AS rn
    FROM membership) WHERE rn = 1
)"""

_LATEST = f"""{_ASSIGNED},
latest AS (
  SELECT line, station_id, stop_id, station_name, "order" FROM (
    SELECT *, row_number() OVER (PARTITION BY line, station_id ORDER BY stop_id DESC) AS rn
    FROM assigned) WHERE rn = 1
)"""

ASSIGN_LINE = f"WITH {_ASSIGNED} SELECT * FROM assigned"

LINE_MEMBERSHIP = f"WITH {_MEMBERSHIP} SELECT * FROM membership"

DISTINCT_LINE_STATIONS = f"WITH {_LINE_STATIONS} SELECT * FROM line_stations"

LINE_TOPOLOGY = f"""WITH {_LINE_STATIONS}
SELECT line, station_id, station_name,
       CAST(row_number() OVER w - 1 AS INTEGER) AS position,
       lag(station_id) OVER w AS prev_station_id, lead(station_id) OVER w AS next_station_id
FROM line_stations
WINDOW w AS (PARTITION BY line ORDER BY "order" NULLS LAST, station_id)"""

LATEST_BY_KEY = f"WITH {_LATEST} SELECT * FROM latest"

STATION_TABLE = f"""WITH {_ASSIGNED}
SELECT station_id, station_name, "order", line FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY stop_id DESC) AS rn
  FROM assigned) WHERE rn = 1"""

LINE_COLOR_CODE = f"""WITH {_ASSIGNED}
SELECT line, CASE line WHEN 'blue' THEN '#1E90FF' WHEN 'red' THEN '#DC143C'
                       WHEN 'green' THEN '#32CD32' ELSE '0xFFFFFF' END AS color_code
FROM (SELECT DISTINCT line FROM assigned)"""

BOARD_ORDER = f"""WITH {_LATEST}
SELECT line, station_id, "order",
       CAST(row_number() OVER (ORDER BY CASE line WHEN 'blue' THEN 1 WHEN 'green' THEN 2 ELSE 3 END,
                                        "order" NULLS LAST, station_id) AS INTEGER) AS position
FROM latest WHERE line <> ''"""

STATION_TOPIC_NAME = """SELECT station_name, slug, 'net.metrorail.' || slug || '.arrivals.v1' AS topic
FROM (SELECT station_name,
             replace(replace(replace(replace(lower(station_name), '/', '_and_'), ' ', '_'),
                     '-', '_'), '''', '') AS slug
      FROM (SELECT DISTINCT station_name FROM stops))"""

STOPS = "SELECT * FROM stops"

TOPIC_SCAN = "SELECT * FROM transit_log WHERE topic = 'net.metrorail.station.turnstile.v1'"

TOPIC_PATTERN_SCAN = r"""SELECT * FROM transit_log
WHERE regexp_matches(topic, '^net\.metrorail\..+\.arrivals\.v1$')"""

RIDERSHIP_UNMATCHED = f"""WITH {_LINE_STATIONS}
SELECT line, station_id FROM line_stations
WHERE station_id NOT IN (SELECT station_id FROM ridership_seed WHERE station_id IS NOT NULL)"""

_LOOKUP = f"""{_LINE_STATIONS},
periods AS (
  SELECT TIMESTAMP '2026-03-02 00:00:00' + k * INTERVAL 300 SECOND AS period_start
  FROM range(0, 8064) t(k)
),
lookup AS (
  SELECT s.line, s.station_id, p.period_start, r.avg_weekday_rides, r.avg_saturday_rides,
         r.avg_sunday_holiday_rides, c.ridership_ratio
  FROM line_stations s JOIN ridership_seed r ON r.station_id = s.station_id
  CROSS JOIN periods p
  LEFT JOIN ridership_curve c ON c.hour = hour(p.period_start) AND c.hour BETWEEN 0 AND 23
),
riders AS (
  SELECT *, CAST(round_even(CASE dayofweek(period_start) WHEN 6 THEN avg_saturday_rides
                                 WHEN 0 THEN avg_sunday_holiday_rides
                                 ELSE avg_weekday_rides END, 0) AS BIGINT) AS riders
  FROM lookup
),
expected AS (
  SELECT *, CASE WHEN riders IS NOT NULL
                 THEN CAST(greatest(floor(CAST(riders AS DOUBLE) * ridership_ratio / 12.0), 0) AS BIGINT)
            END AS expected
  FROM riders
)"""

RIDERSHIP_LOOKUP = f"""WITH {_LOOKUP}
SELECT line, station_id, period_start, avg_weekday_rides, avg_saturday_rides,
       avg_sunday_holiday_rides, ridership_ratio FROM lookup"""

DAY_TYPE_RIDERS = f"WITH {_LOOKUP} SELECT line, station_id, period_start, riders FROM riders"

EXPECTED_ENTRIES = f"""WITH {_LOOKUP}
SELECT line, station_id, period_start, riders, expected FROM expected"""

EXPAND_COUNTS = f"""WITH {_LOOKUP}
SELECT line, station_id, period_start, CAST(n AS INTEGER) AS entry_no
FROM expected, unnest(range(1, expected + 1)) t(n) WHERE expected > 0"""
