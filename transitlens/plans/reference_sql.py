"""Independent SQL statements of what the jobs in :mod:`transitlens.plans.jobs`
compute, for checking them.

They are written in DuckDB's dialect over views named like the feed tables
(``rail_feed``, ``light_rail_feed``, ``ferry_feed``, ``bus_feed``,
``gtfs_routes``, ``line_names``, ``file_listing``).  Each constant is named
for the job whose result it states; ``REFERENCE_SQL`` maps job names to them.
Jobs whose result SQL cannot state exactly (approximations, written files
read back, streams) have no entry.
"""

from __future__ import annotations


def _file_date(feed: str) -> str:
    return (f"try_strptime(regexp_extract(feed_file, '^{feed}_([0-9]{{8}})\\.txt$', 1), '%Y%m%d')::DATE")


def _in_force(table: str) -> str:
    return (f"(SELECT t.* FROM {table} t JOIN (SELECT feed_file, max(landed_at) AS landed_at FROM {table} "
            f"GROUP BY feed_file) m USING (feed_file, landed_at))")


def _floor(col: str = "occupancy_range") -> str:
    lo = f"split_part({col}, '-', 1)"
    n = f"(CASE WHEN regexp_full_match({lo}, '[0-9]+') THEN TRY_CAST({lo} AS INTEGER) END)"
    return f"(CASE WHEN {n} > 0 THEN {n} - 1 WHEN {n} = 0 THEN 0 END)"


def _ts(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def _clock_ts(date: str, clock: str) -> str:
    return (f"(CASE WHEN regexp_full_match({clock}, '([0-3][0-9]|4[0-7]):[0-5][0-9]:[0-5][0-9]') THEN "
            f"{date}::TIMESTAMP + to_hours(split_part({clock}, ':', 1)::BIGINT) "
            f"+ to_minutes(split_part({clock}, ':', 2)::BIGINT) + to_seconds(split_part({clock}, ':', 3)::BIGINT) END)")


_SEQ_ORDER = "[(seq IS NULL)::BIGINT, coalesce(seq, 0)::BIGINT, row_id]"

# Stop events of the rail family, one CTE body per mode.
_RAIL_EVENTS = f"""
SELECT 'rail' AS mode, {_file_date('RLOC')} AS service_date, trip_name AS trip_key, row_id,
       node_seq_order AS seq, act_stop_stn AS stop,
       {_ts('coalesce(act_stn_dprt_time, act_stn_arrv_time, pln_stn_dprt_time)')} AS event_ts,
       {_floor()} AS load, trip_zone AS line_feed, segment_direction AS direction,
       coalesce(seat_capacity, 0) AS capacity, orig_stn AS origin, dest_stn AS destination
FROM {_in_force('rail_feed')}
WHERE contains(card_type, 'All card types') AND trip_name IS NOT NULL
  AND (reporting_line IS NULL OR reporting_line NOT IN
       (SELECT feed_name FROM line_names WHERE kind = 'regional'))
"""

_LIGHT_RAIL_EVENTS = f"""
SELECT 'light_rail' AS mode, {_file_date('LLOC')} AS service_date, stop_id_start_time AS trip_key, row_id,
       stop_seq AS seq, replace(orig_stn, ' Light Rail', '') AS stop, {_ts('act_stn_dprt_time')} AS event_ts,
       {_floor()} AS load, route_id AS line_feed, direction, coalesce(seat_capacity, 0) AS capacity,
       NULL::VARCHAR AS origin, NULL::VARCHAR AS destination
FROM {_in_force('light_rail_feed')}
WHERE TRY_CAST(try_strptime(service_date, '%Y-%m-%d') AS DATE) = {_file_date('LLOC')}
  AND regexp_full_match(service_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND stop_id_start_time IS NOT NULL
"""

_FERRY_EVENTS = f"""
SELECT 'ferry' AS mode, {_file_date('FLOC')} AS service_date, run_number AS trip_key, row_id,
       stop_seq AS seq,
       CASE WHEN strpos(location, ' Wharf') > 0 THEN substr(location, 1, strpos(location, ' Wharf') - 1)
            ELSE location END AS stop,
       {_ts('deprt_actual')} AS event_ts, {_floor()} AS load, route_desc AS line_feed, direction,
       coalesce(capacity, 0) AS capacity, NULL::VARCHAR AS origin, NULL::VARCHAR AS destination
FROM {_in_force('ferry_feed')}
WHERE TRY_CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE) = {_file_date('FLOC')}
  AND regexp_full_match(run_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND run_number IS NOT NULL
"""


def _rail_family_trips(events: str) -> str:
    return f"""
WITH ev AS ({events}),
t AS (
  SELECT mode, service_date, trip_key,
         arg_min({{'line_feed': line_feed, 'direction': direction, 'capacity': capacity,
                   'origin': origin, 'destination': destination}},
                 CASE WHEN mode = 'rail' THEN [0::BIGINT, 0::BIGINT, row_id] ELSE {_SEQ_ORDER} END) AS f,
         arg_min(stop, {_SEQ_ORDER}) FILTER (WHERE stop IS NOT NULL) AS first_stop,
         arg_max(stop, {_SEQ_ORDER}) FILTER (WHERE stop IS NOT NULL) AS last_stop,
         min(event_ts) AS start_ts, max(coalesce(load, 0)) AS peak_load,
         list({{'seq': seq, 'stop': stop, 'event_ts': event_ts, 'load': load}}
              ORDER BY seq NULLS LAST, row_id) AS stops
  FROM ev GROUP BY mode, service_date, trip_key
),
named AS (
  SELECT t.*, coalesce(c.code, t.f.line_feed) AS line
  FROM t LEFT JOIN (SELECT mode, feed_name, code FROM line_names WHERE kind = 'line') c
    ON c.mode = t.mode AND c.feed_name = t.f.line_feed
)
SELECT mode, service_date, trip_key,
       CASE WHEN mode = 'light_rail' THEN trip_key
            WHEN line = 'M1' AND ends_with(trip_key, ':1000') THEN substr(trip_key, 10, 7)
            WHEN regexp_full_match(line, 'F[0-9]') THEN split_part(trip_key, '-', 1) || '-'
                 || string_split(string_split(trip_key, '-')[-1], '.')[-1]
            ELSE trip_key END AS trip_name,
       line,
       CASE WHEN mode = 'rail' THEN f.origin ELSE first_stop END AS origin,
       CASE WHEN mode = 'rail' THEN f.destination ELSE last_stop END AS destination,
       start_ts, f.capacity::INTEGER AS capacity, f.direction AS direction, peak_load::INTEGER AS peak_load, stops
FROM named
"""


RAIL_TRIPS = _rail_family_trips(_RAIL_EVENTS)
LIGHT_RAIL_TRIPS = _rail_family_trips(_LIGHT_RAIL_EVENTS)
FERRY_TRIPS = _rail_family_trips(_FERRY_EVENTS)

_PUBLIC_ROUTES = ("SELECT route_short_name FROM gtfs_routes WHERE route_type = 700 "
                  "AND route_short_name NOT IN ('SW1', 'SW2', 'SW3')")

_BUS_ROWS = f"""
SELECT b.*, {_file_date('BLOC')} AS service_date, split_part(coalesce(route, route_variant), '-', 1) AS rroute
FROM {_in_force('bus_feed')} b
WHERE (route IS NOT NULL OR route_variant IS NOT NULL)
  AND NOT (depot IS NOT DISTINCT FROM 'UNKNOWN' AND occupancy_range IS NOT DISTINCT FROM '0-20')
  AND trip_id IS NOT NULL
  AND split_part(coalesce(route, route_variant), '-', 1) IN ({_PUBLIC_ROUTES})
"""

BUS_TRIPS = f"""
WITH r AS ({_BUS_ROWS}),
k AS (
  SELECT *, transit_stop_sequence AS seq FROM (
    SELECT *, row_number() OVER (PARTITION BY service_date, trip_id, transit_stop_sequence
                                 ORDER BY schd_arrive_time NULLS LAST, row_id) AS rn FROM r) WHERE rn = 1
),
t AS (
  SELECT service_date, trip_id AS trip_key,
         arg_min(rroute, {_SEQ_ORDER}) FILTER (WHERE rroute IS NOT NULL) AS line,
         min(actual_arrive_time) AS start_time,
         arg_min(total_capacity, {_SEQ_ORDER}) FILTER (WHERE total_capacity IS NOT NULL) AS capacity,
         arg_min(direction, {_SEQ_ORDER}) FILTER (WHERE direction IS NOT NULL) AS direction,
         arg_min(depot, {_SEQ_ORDER}) FILTER (WHERE depot IS NOT NULL) AS depot,
         arg_min(coalesce(bus_configuration, 'Unknown'), {_SEQ_ORDER}) AS bus_type,
         max(coalesce({_floor()}, 0)) AS peak_load,
         list({{'seq': seq, 'stop': transit_stop, 'scheduled': schd_arrive_time,
               'actual': actual_arrive_time, 'load': {_floor()}}} ORDER BY seq NULLS LAST) AS stops
  FROM k GROUP BY service_date, trip_id
)
SELECT 'bus' AS mode, service_date, trip_key, trip_key AS trip_name, line, start_time,
       {_clock_ts('service_date', 'start_time')} AS start_ts, capacity::INTEGER AS capacity, direction, depot,
       bus_type, peak_load::INTEGER AS peak_load, stops
FROM t
"""

BUS_STOP_DIMENSION = f"""
WITH r AS ({_BUS_ROWS}),
f AS (
  SELECT transit_stop AS stop_id,
         arg_min({{'d': transit_stop_description, 's': suburb, 'la': latitude, 'lo': longitude}},
                 [epoch(service_date)::BIGINT, row_id]) AS v
  FROM r WHERE transit_stop IS NOT NULL GROUP BY transit_stop
)
SELECT stop_id,
       CASE WHEN strpos(split_part(v.d, ',', 1), ' - ') > 0
            THEN substr(split_part(v.d, ',', 1), strpos(split_part(v.d, ',', 1), ' - ') + 3) END AS name,
       v.s AS suburb, v.la AS lat, v.lo AS lon
FROM f
"""

BUS_ROUTE_DIMENSION = """
SELECT route_short_name AS route, arg_max({'n': route_long_name}, src_line).n AS long_name
FROM gtfs_routes WHERE route_type = 700 GROUP BY route_short_name
"""

PUBLIC_ROUTE_SET = f"SELECT DISTINCT route_short_name AS route FROM ({_PUBLIC_ROUTES})"

OCCUPANCY_FLOOR = " UNION ALL ".join(
    f"SELECT '{m}' AS mode, row_id, occupancy_range, {_floor()} AS load FROM {m}_feed"
    for m in ("rail", "light_rail", "ferry", "bus"))

FILL_DEPARTURE_TIME = """
SELECT row_id, coalesce(act_stn_dprt_time, act_stn_arrv_time, pln_stn_dprt_time) AS departure,
       CASE WHEN act_stn_dprt_time IS NOT NULL THEN 'departure'
            WHEN act_stn_arrv_time IS NOT NULL THEN 'arrival'
            WHEN pln_stn_dprt_time IS NOT NULL THEN 'planned' END AS source
FROM rail_feed
"""

FILL_DEFAULTS = """
SELECT 'rail' AS mode, row_id, coalesce(seat_capacity, 0) AS capacity, NULL::VARCHAR AS bus_type FROM rail_feed
UNION ALL SELECT 'light_rail', row_id, coalesce(seat_capacity, 0), NULL FROM light_rail_feed
UNION ALL SELECT 'ferry', row_id, coalesce(capacity, 0), NULL FROM ferry_feed
UNION ALL SELECT 'bus', row_id, total_capacity, coalesce(bus_configuration, 'Unknown') FROM bus_feed
"""

RESOLVE_ROUTE = """
SELECT row_id, split_part(coalesce(route, route_variant), '-', 1) AS route FROM bus_feed
WHERE route IS NOT NULL OR route_variant IS NOT NULL
"""

DROP_UNINFORMATIVE_ROWS = """
SELECT row_id FROM bus_feed
WHERE NOT (depot IS NOT DISTINCT FROM 'UNKNOWN' AND occupancy_range IS NOT DISTINCT FROM '0-20')
"""

KEEP_PUBLIC_ROUTES = f"SELECT * FROM ({RESOLVE_ROUTE}) WHERE route IN ({_PUBLIC_ROUTES})"

EXCLUDE_REGIONAL_LINES = """
SELECT row_id, reporting_line FROM rail_feed
WHERE reporting_line IS NULL OR reporting_line NOT IN (SELECT feed_name FROM line_names WHERE kind = 'regional')
"""

PREFILTER_RAIL_ROWS = "SELECT * FROM rail_feed WHERE contains(card_type, 'All card types')"

FILTER_SERVICE_DATE = f"""
SELECT 'light_rail' AS mode, row_id, feed_file FROM light_rail_feed
WHERE regexp_full_match(service_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_CAST(try_strptime(service_date, '%Y-%m-%d') AS DATE) = {_file_date('LLOC')}
UNION ALL
SELECT 'ferry', row_id, feed_file FROM ferry_feed
WHERE regexp_full_match(run_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE) = {_file_date('FLOC')}
"""

CLEAN_STOP_NAMES = """
SELECT DISTINCT 'light_rail' AS mode, orig_stn AS raw, replace(orig_stn, ' Light Rail', '') AS clean
FROM light_rail_feed WHERE orig_stn IS NOT NULL
UNION ALL
SELECT DISTINCT 'ferry', location,
       CASE WHEN strpos(location, ' Wharf') > 0 THEN substr(location, 1, strpos(location, ' Wharf') - 1)
            ELSE location END
FROM ferry_feed WHERE location IS NOT NULL
"""

STOP_NAME_FROM_DESCRIPTION = """
SELECT DISTINCT transit_stop_description AS description,
       CASE WHEN strpos(split_part(transit_stop_description, ',', 1), ' - ') > 0
            THEN substr(split_part(transit_stop_description, ',', 1),
                        strpos(split_part(transit_stop_description, ',', 1), ' - ') + 3) END AS name
FROM bus_feed WHERE transit_stop_description IS NOT NULL
"""

MAP_LINE_CODES = """
WITH n AS (
  SELECT DISTINCT 'rail' AS mode, trip_zone AS feed_name FROM rail_feed WHERE trip_zone IS NOT NULL
  UNION SELECT DISTINCT 'light_rail', route_id FROM light_rail_feed WHERE route_id IS NOT NULL
  UNION SELECT DISTINCT 'ferry', route_desc FROM ferry_feed WHERE route_desc IS NOT NULL
)
SELECT n.mode, n.feed_name, coalesce(c.code, n.feed_name) AS line, c.code IS NOT NULL AS mapped
FROM n LEFT JOIN (SELECT feed_name, code FROM line_names WHERE kind = 'line') c USING (feed_name)
"""

SERVICE_TIMESTAMP = f"""
SELECT row_id, {_clock_ts(_file_date('BLOC'), 'schd_arrive_time')} AS scheduled_ts,
       {_clock_ts(_file_date('BLOC'), 'actual_arrive_time')} AS actual_ts
FROM bus_feed
"""

DEDUP_BUS_STOP_EVENTS = f"""
SELECT service_date, trip_id, seq, row_id FROM (
  SELECT {_file_date('BLOC')} AS service_date, trip_id, transit_stop_sequence AS seq, row_id,
         row_number() OVER (PARTITION BY feed_file, trip_id, transit_stop_sequence
                            ORDER BY schd_arrive_time NULLS LAST, row_id) AS rn
  FROM {_in_force('bus_feed')} WHERE trip_id IS NOT NULL) WHERE rn = 1
"""

DELIVERY_AUDIT = " UNION ALL ".join(f"""
SELECT '{m}' AS mode, feed_file, {_file_date(f)} AS file_date, count(DISTINCT landed_at) AS deliveries,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       (min(landed_at)::DATE - {_file_date(f)})::INTEGER AS days_late,
       count(*) FILTER (WHERE landed_at = (SELECT max(landed_at) FROM {m}_feed x WHERE x.feed_file = t.feed_file))
         AS rows_in_force,
       count(*) AS rows_total
FROM {m}_feed t GROUP BY feed_file""" for m, f in (("rail", "RLOC"), ("light_rail", "LLOC"),
                                                   ("ferry", "FLOC"), ("bus", "BLOC")))

DATASET_CATALOG = """
WITH m AS (
  SELECT list_filter(regexp_extract_all(path, '(RLOC|LLOC|FLOC|BLOC)_([0-9]{8})\\.json'),
                     lambda x: try_strptime(substr(x, 6, 8), '%Y%m%d') IS NOT NULL)[1] AS hit
  FROM file_listing
),
c AS (
  SELECT substr(hit, 1, 4) AS feed, try_strptime(substr(hit, 6, 8), '%Y%m%d')::DATE AS file_date,
         count(*) AS n_files
  FROM m WHERE hit IS NOT NULL GROUP BY ALL
)
SELECT feed, CASE feed WHEN 'RLOC' THEN 'rail' WHEN 'LLOC' THEN 'light_rail' WHEN 'FLOC' THEN 'ferry'
                       ELSE 'bus' END AS mode,
       file_date, n_files, row_number() OVER (PARTITION BY feed ORDER BY file_date DESC)::INTEGER AS recency
FROM c
"""

MISSING_DAYS = f"""
WITH d AS (
  SELECT m.mode, g.day::DATE AS day
  FROM (VALUES ('rail'), ('light_rail'), ('ferry'), ('bus')) m(mode),
       generate_series(DATE '2026-03-02', DATE '2026-03-29', INTERVAL 1 DAY) g(day)
)
SELECT mode, day FROM d WHERE (mode, day) NOT IN (SELECT mode, file_date FROM ({DATASET_CATALOG}))
"""


# --- the shared trip table and its stop elements -------------------------------------

def _unified(sql: str, bus: bool) -> str:
    if bus:
        return f"""
SELECT mode, service_date, trip_key, trip_name, line, NULL::VARCHAR AS origin, NULL::VARCHAR AS destination,
       start_time, start_ts, capacity, direction, depot, bus_type, peak_load,
       list_transform(stops, lambda s: {{'seq': s.seq, 'stop': s.stop, 'event_ts': NULL::TIMESTAMP,
                                        'scheduled': s.scheduled, 'actual': s.actual, 'load': s.load}}) AS stops
FROM ({sql})"""
    return f"""
SELECT mode, service_date, trip_key, trip_name, line, origin, destination, NULL::VARCHAR AS start_time,
       start_ts, capacity, direction, NULL::VARCHAR AS depot, NULL::VARCHAR AS bus_type, peak_load,
       list_transform(stops, lambda s: {{'seq': s.seq, 'stop': s.stop, 'event_ts': s.event_ts,
                                        'scheduled': NULL::VARCHAR, 'actual': NULL::VARCHAR, 'load': s.load}}) AS stops
FROM ({sql})"""


RAIL_FAMILY_TRIPS = " UNION ALL ".join(_unified(q, False) for q in (RAIL_TRIPS, LIGHT_RAIL_TRIPS, FERRY_TRIPS))
ALL_TRIPS = RAIL_FAMILY_TRIPS + " UNION ALL " + _unified(BUS_TRIPS, True)


def _elements(trips: str) -> str:
    return f"""
SELECT t.*, u.pos::INTEGER AS pos, t.stops[u.pos] AS s, t.stops[u.pos].seq AS seq, t.stops[u.pos].stop AS stop,
       t.stops[u.pos].event_ts AS event_ts, t.stops[u.pos].actual AS actual, t.stops[u.pos].load AS load,
       coalesce(t.stops[u.pos].load, 0) AS load0, coalesce(t.stops[u.pos + 1].load, 0) AS next_load
FROM ({trips}) t, unnest(generate_series(1, len(t.stops))) u(pos)"""


def _band(load: str, cap: str) -> str:
    r = f"({load})::DOUBLE / ({cap})"
    return (f"(CASE WHEN ({load}) IS NULL OR ({cap}) IS NULL THEN NULL "
            f"WHEN ({cap}) = 0 THEN CASE WHEN ({load}) < 0 THEN 'green' ELSE 'maroon' END "
            f"WHEN {r} = 0 THEN 'grey' WHEN {r} <= 0.25 THEN 'green' WHEN {r} <= 0.5 THEN 'darkorange' "
            f"WHEN {r} <= 0.75 THEN 'red' ELSE 'maroon' END)")


def _delta_band(delta: str, cap: str) -> str:
    r = f"(({delta})::DOUBLE / ({cap}) + 0.5)"
    return (f"(CASE WHEN ({delta}) IS NULL OR ({cap}) IS NULL THEN NULL "
            f"WHEN ({cap}) = 0 THEN CASE WHEN ({delta}) < 0 THEN 'green' ELSE 'maroon' END "
            f"WHEN {r} = 0 THEN 'grey' WHEN {r} <= 0.25 THEN 'green' WHEN {r} <= 0.5 THEN 'darkorange' "
            f"WHEN {r} <= 0.75 THEN 'red' ELSE 'maroon' END)")


def _eff(line: str = "line", cap: str = "capacity") -> str:
    return f"(CASE WHEN {line} IN ('M1', 'L2', 'L3') THEN {cap} * 2 ELSE {cap} END)"


def _direction_label(col: str = "direction") -> str:
    return (f"(CASE WHEN {col} IN ('Up', 'Inbound') THEN 'Towards City' "
            f"WHEN {col} IN ('Down', 'Outbound') THEN 'Away from City' ELSE {col} END)")


def _title(col: str) -> str:
    low = f"lower({col})"
    ch = f"substr({low}, i, 1)"
    prev = f"substr({low}, i - 1, 1)"
    return (f"(CASE WHEN {col} IS NOT NULL THEN array_to_string(list_transform(generate_series(1, length({low})), "
            f"lambda i: CASE WHEN regexp_matches({ch}, '\\p{{L}}') AND (i = 1 OR NOT regexp_matches({prev}, "
            f"'[A-Za-z0-9_]')) THEN upper({ch}) ELSE {ch} END), '') END)")


_ALL_EL = _elements(ALL_TRIPS)
_RF_EL = _elements(RAIL_FAMILY_TRIPS)
_BUS_EL = _elements(_unified(BUS_TRIPS, True))
_K = "mode, service_date, trip_key"

OUTPUT_COUNTS = f"SELECT mode, service_date, count(*) AS trips FROM ({ALL_TRIPS}) GROUP BY mode, service_date"

EXPLODE_STOPS = f"""
SELECT {_K}, pos, s.seq AS seq, s.stop AS stop, s.event_ts AS event_ts, s.scheduled AS scheduled,
       s.actual AS actual, s.load AS load FROM ({_ALL_EL})"""

LOAD_DELTA = f"SELECT {_K}, pos, seq, load0 AS load, next_load - load0 AS delta FROM ({_ALL_EL})"

DEPARTURE_LOAD = f"SELECT {_K}, pos, load0 AS load, next_load AS departure_load FROM ({_RF_EL})"

LOAD_BAND = f"SELECT {_K}, pos, load, capacity, {_band('load', 'capacity')} AS band FROM ({_ALL_EL})"

DELTA_BAND = f"""
SELECT {_K}, pos, next_load - load0 AS delta, capacity, {_delta_band('next_load - load0', 'capacity')} AS delta_band
FROM ({_ALL_EL})"""

LOAD_PERCENT = f"""
SELECT service_date, trip_key, pos, load, capacity,
       CASE WHEN load IS NULL THEN NULL WHEN load = 0 THEN 0 WHEN capacity IS NULL OR capacity = 0 THEN NULL
            ELSE floor(100 * load::BIGINT / capacity::DOUBLE)::INTEGER END AS percent
FROM ({_BUS_EL})"""

DISPLAY_LABELS = f"""
SELECT {_K}, pos,
       CASE mode WHEN 'rail' THEN 'Trains' WHEN 'light_rail' THEN 'Light Rail' WHEN 'ferry' THEN 'Ferries'
                 WHEN 'bus' THEN 'Buses' END AS mode_name,
       {_direction_label()} AS direction_label,
       CASE WHEN load = 0 THEN '0-20' ELSE load::VARCHAR END AS load_label,
       CASE WHEN next_load - load0 > 0 THEN '+' || (next_load - load0)::VARCHAR
            ELSE (next_load - load0)::VARCHAR END AS delta_label,
       stop || ' - ' || (CASE WHEN mode = 'bus' THEN substr(actual, 1, 5) ELSE strftime(event_ts, '%H:%M') END)
         AS point_label
FROM ({_ALL_EL})"""

TIME_LABELS = f"""
SELECT {_K}, strftime(service_date, '%a %d %b %Y') AS date_label, strftime(service_date, '%Y%m%d') AS day_key,
       strftime(service_date, '%Y-%m') AS month_key, strftime(service_date, '%Y-%m-%d') AS iso_day,
       CASE WHEN mode = 'bus' THEN substr(start_time, 1, 5) ELSE strftime(start_ts, '%H:%M') END AS time_label
FROM ({ALL_TRIPS})"""

FIRST_VISIT = f"""
SELECT {_K}, stop AS station, arg_min({{'t': event_ts}}, pos).t AS first_ts, count(*) AS visits
FROM ({_RF_EL}) WHERE stop IS NOT NULL GROUP BY {_K}, stop"""

LAST_TRIP_PER_NAME = f"""
SELECT mode, service_date, trip_name, max(trip_key) AS trip_key, count(*) AS n_trips
FROM ({ALL_TRIPS}) WHERE trip_name IS NOT NULL GROUP BY mode, service_date, trip_name"""

STOP_TRIP_INDEX = f"""
SELECT mode, service_date, stop, list(trip_key ORDER BY trip_key) AS trip_keys, count(*) AS visits
FROM ({_ALL_EL}) WHERE stop IS NOT NULL GROUP BY mode, service_date, stop"""

ROUTE_TRIP_INDEX = f"""
SELECT service_date, upper(line) AS route, list(trip_key ORDER BY trip_key) AS trip_keys
FROM ({BUS_TRIPS}) WHERE line IS NOT NULL GROUP BY service_date, upper(line)"""

STATION_LIST = f"""
SELECT mode, station, row_number() OVER (PARTITION BY mode ORDER BY station)::INTEGER AS ordinal
FROM (SELECT DISTINCT mode, stop AS station FROM ({_RF_EL}) WHERE stop IS NOT NULL)"""

STATION_BOARD = f"""
SELECT {_K}, pos, stop AS station, trip_name, line, {_direction_label()} AS direction_label, origin, destination,
       first_value(event_ts) OVER (PARTITION BY {_K}, stop ORDER BY pos) AS at, event_ts AS visit_ts, peak_load,
       {_eff()} AS effective_capacity, {_band('peak_load', _eff())} AS band
FROM ({_RF_EL})"""

TRIP_PROFILE = f"""
SELECT {_K}, pos, seq, stop, event_ts, strftime(event_ts, '%H:%M') AS time_label, load0 AS load,
       next_load - load0 AS delta, next_load AS departure_load, {_band('load0', _eff())} AS band,
       {_delta_band('next_load - load0', _eff())} AS delta_band,
       bool_and(next_load = 0) OVER (PARTITION BY {_K}) AS empty_trip
FROM ({_RF_EL})"""

BUS_TRIP_PROFILE = f"""
SELECT e.service_date, e.trip_key, e.pos, e.seq, e.stop, d.name AS stop_name, e.actual,
       substr(e.actual, 1, 5) AS time_label, coalesce(d.name, e.stop) || ' - ' || substr(e.actual, 1, 5) AS label,
       e.load0 AS load, e.next_load - e.load0 AS delta, {_band('e.load0', 'e.capacity')} AS band,
       {_delta_band('e.next_load - e.load0', 'e.capacity')} AS delta_band
FROM ({_BUS_EL}) e LEFT JOIN ({BUS_STOP_DIMENSION}) d ON d.stop_id = e.stop"""

ATTACH_STOP_NAMES = f"""
SELECT e.service_date, e.trip_key, e.pos, e.stop, d.name AS stop_name
FROM ({_BUS_EL}) e LEFT JOIN ({BUS_STOP_DIMENSION}) d ON d.stop_id = e.stop"""

ENDPOINT_SUBURBS = f"""
WITH t AS (SELECT service_date, trip_key, stops[1].stop AS first_stop, stops[-1].stop AS last_stop
           FROM ({BUS_TRIPS})),
d AS (SELECT stop_id, {_title('suburb')} AS title FROM ({BUS_STOP_DIMENSION}))
SELECT t.service_date, t.trip_key, t.first_stop, t.last_stop, a.title AS origin, b.title AS destination
FROM t LEFT JOIN d a ON a.stop_id = t.first_stop LEFT JOIN d b ON b.stop_id = t.last_stop"""

ROUTE_BOARD = f"""
WITH e AS ({ENDPOINT_SUBURBS})
SELECT t.service_date, t.trip_key, t.line, {_direction_label('t.direction')} AS direction_label,
       e.origin AS origin_suburb, e.destination AS destination_suburb, t.start_time, t.start_ts, t.peak_load,
       t.capacity,
       CASE WHEN t.peak_load = 0 THEN 0 WHEN t.capacity IS NULL OR t.capacity = 0 THEN NULL
            ELSE floor(100 * t.peak_load::BIGINT / t.capacity::DOUBLE)::INTEGER END AS peak_percent,
       {_band('t.peak_load', 't.capacity')} AS band
FROM ({BUS_TRIPS}) t JOIN e USING (service_date, trip_key)"""

TRIP_SUMMARY = f"""
WITH e AS ({ENDPOINT_SUBURBS})
SELECT t.mode, t.service_date, t.trip_key, t.trip_name, t.line,
       CASE WHEN t.mode = 'bus' THEN e.origin ELSE t.origin END AS origin,
       CASE WHEN t.mode = 'bus' THEN e.destination ELSE t.destination END AS destination,
       t.start_ts, strftime(t.start_ts, '%Y-%m-%d %H:%M') AS start_label, t.capacity, t.bus_type, t.depot
FROM ({ALL_TRIPS}) t LEFT JOIN e ON t.mode = 'bus' AND e.service_date = t.service_date AND e.trip_key = t.trip_key"""

TRIPS_FOR_KEYS = f"""
SELECT {_K}, line, len(list_filter(stops, lambda s: s.stop = 'Central Junction'))::BIGINT AS matches
FROM ({ALL_TRIPS}) WHERE len(list_filter(stops, lambda s: s.stop = 'Central Junction')) > 0"""

LINE_DAILY_CROWDING = f"""
SELECT mode, service_date, line, count(*) AS trips,
       count(*) FILTER (WHERE {_band('peak_load', _eff())} IN ('red', 'maroon')) AS crowded,
       max(peak_load) AS max_peak
FROM ({ALL_TRIPS}) GROUP BY mode, service_date, line"""

TOP_BOARDING_STOPS = f"""
SELECT mode, rank, stop, boardings FROM (
  SELECT mode, stop, boardings,
         row_number() OVER (PARTITION BY mode ORDER BY boardings DESC, stop)::INTEGER AS rank
  FROM (SELECT mode, stop, sum(greatest(next_load - load0, 0))::BIGINT AS boardings
        FROM ({_ALL_EL}) WHERE stop IS NOT NULL GROUP BY mode, stop))
WHERE rank <= 20"""

STATION_HOURLY_LOAD = f"""
SELECT mode, stop AS station, hour(event_ts)::INTEGER AS hour,
       CASE WHEN isodow(service_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
       count(*) AS events, avg(load) AS mean_load, max(load) AS max_load
FROM ({_RF_EL}) WHERE stop IS NOT NULL AND event_ts IS NOT NULL AND load IS NOT NULL
GROUP BY ALL"""

ROUTE_HOURLY_LOAD = f"""
SELECT line AS route, (TRY_CAST(substr(actual, 1, 2) AS INTEGER) % 24)::INTEGER AS hour,
       CASE WHEN isodow(service_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
       count(*) AS events, avg(load) AS mean_load, max(load) AS max_load
FROM ({_BUS_EL}) WHERE line IS NOT NULL AND load IS NOT NULL AND regexp_matches(actual, '^[0-4][0-9]:')
GROUP BY ALL"""

LINE_STOP_LOAD = f"""
SELECT mode, line, direction, stop, count(*) AS visits, avg(load) AS mean_load, max(load) AS max_load
FROM ({_ALL_EL}) WHERE stop IS NOT NULL AND load IS NOT NULL
GROUP BY mode, line, direction, stop"""

BUS_STOP_DELAYS = f"""
WITH e AS (
  SELECT line AS route, stop, {_clock_ts('service_date', 's.scheduled')} AS sched,
         {_clock_ts('service_date', 's.actual')} AS act
  FROM ({_BUS_EL}))
SELECT route, stop, hour(sched)::INTEGER AS hour, count(*) AS visits,
       avg(date_diff('second', sched, act)) AS mean_delay_s, max(date_diff('second', sched, act)) AS max_delay_s
FROM e WHERE sched IS NOT NULL AND act IS NOT NULL AND stop IS NOT NULL
GROUP BY route, stop, hour(sched)"""

DOWNSAMPLE_BUS_PROFILE = f"""
WITH t AS (
  SELECT service_date, trip_key, list_transform(stops, lambda s: coalesce(s.load, 0)) AS l,
         len(stops) AS n, ceil(len(stops) / 12)::INTEGER AS st
  FROM ({BUS_TRIPS}) WHERE len(stops) > 0
),
w AS (
  SELECT service_date, trip_key, w AS point, ((w - 1) * st + 1)::INTEGER AS first_pos,
         list_avg(l[(w - 1) * st + 1 : least(w * st, n)])::DOUBLE AS value, false AS is_tail
  FROM t, unnest(generate_series(1, ceil(n / st)::INTEGER)) u(w)
)
SELECT service_date, trip_key, point::INTEGER AS point, first_pos, value, is_tail FROM w
UNION ALL
SELECT service_date, trip_key, (ceil(n / st) + 1)::INTEGER, n::INTEGER, l[n]::DOUBLE, true
FROM t WHERE n % st <> 1"""

EMPTY_TRIP_FLAGS = f"""
SELECT {_K}, bool_and(next_load = 0) AS empty FROM ({_RF_EL}) GROUP BY {_K}
UNION ALL
SELECT 'bus', service_date, trip_key, bool_and(value = 0) FROM ({DOWNSAMPLE_BUS_PROFILE})
GROUP BY service_date, trip_key"""

PEAK_LOAD_SERIES = f"""
SELECT service_date, line, direction,
       row_number() OVER (PARTITION BY service_date, line, direction ORDER BY start_ts NULLS LAST, trip_key)::INTEGER
         AS point, trip_key, start_ts, peak_load
FROM ({BUS_TRIPS}) WHERE direction IN ('Inbound', 'Outbound')"""

ROUTE_LABELS = f"""
SELECT l.route, d.long_name, CASE WHEN d.long_name IS NULL THEN l.route ELSE l.route || ' - ' || d.long_name END
         AS label
FROM (SELECT DISTINCT line AS route FROM ({BUS_TRIPS}) WHERE line IS NOT NULL) l
LEFT JOIN ({BUS_ROUTE_DIMENSION}) d USING (route)"""

SEARCH_ROUTES = f"SELECT route, label FROM ({ROUTE_LABELS}) WHERE contains(lower(label), 'ton')"

FILTER_BOARD_FACETS = f"""
SELECT mode, service_date, trip_key, pos, station, line, direction_label, origin, destination, "at", peak_load, band
FROM ({STATION_BOARD}) WHERE line IN ('T1', 'M1') AND direction_label IN ('Towards City')"""


def _any_contains(word: str) -> str:
    cols = ["trip_name", "line", "direction_label", "origin", "destination", "strftime(\"at\", '%H:%M')",
            "peak_load::VARCHAR", "band"]
    return "(" + " OR ".join(f"coalesce(contains(lower({c}), '{word}'), false)" for c in cols) + ")"


SEARCH_BOARD_TEXT = f"""
SELECT mode, service_date, trip_key, pos, station FROM ({STATION_BOARD})
WHERE {_any_contains('green')} AND {_any_contains('towards')}"""

FACET_COUNTS = f"""
WITH b AS ({STATION_BOARD})
SELECT 'line' AS facet, line AS value, count(*) AS rows FROM b GROUP BY line
UNION ALL SELECT 'direction_label', direction_label, count(*) FROM b GROUP BY direction_label
UNION ALL SELECT 'origin', origin, count(*) FROM b GROUP BY origin
UNION ALL SELECT 'destination', destination, count(*) FROM b GROUP BY destination"""

PAGE_BOARD = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY "at" NULLS LAST, mode, service_date, trip_key, pos) AS rank,
         mode, service_date, trip_key, pos, station, line, "at", peak_load, band FROM ({STATION_BOARD}))
WHERE rank BETWEEN 1 AND 10"""

SHORTEN_TRIP_NAMES = f"""
SELECT {_K}, line,
       CASE WHEN line = 'M1' AND ends_with(trip_key, ':1000') THEN substr(trip_key, 10, 7)
            WHEN regexp_full_match(line, 'F[0-9]') THEN split_part(trip_key, '-', 1) || '-'
                 || string_split(string_split(trip_key, '-')[-1], '.')[-1]
            ELSE trip_key END AS trip_name
FROM ({RAIL_FAMILY_TRIPS})"""

EFFECTIVE_CAPACITY = f"SELECT {_K}, line, capacity, {_eff()}::INTEGER AS effective_capacity FROM ({RAIL_FAMILY_TRIPS})"

TRIP_ENDPOINTS = f"SELECT {_K}, origin, destination FROM ({RAIL_FAMILY_TRIPS}) WHERE mode <> 'rail'"

TITLE_CASE_SUBURBS = f"SELECT DISTINCT suburb, {_title('suburb')} AS title FROM bus_feed WHERE suburb IS NOT NULL"

# --- conformed raw rows --------------------------------------------------------------

CONFORM_FEEDS = f"""
SELECT 'rail' AS mode, row_id, {_file_date('RLOC')} AS service_date, trip_name AS trip_key, node_seq_order AS seq,
       act_stop_stn AS stop, coalesce(act_stn_dprt_time, act_stn_arrv_time, pln_stn_dprt_time) AS event_time,
       trip_zone AS line, segment_direction AS direction, seat_capacity AS capacity, occupancy_range
FROM {_in_force('rail_feed')} WHERE contains(card_type, 'All card types')
UNION ALL
SELECT 'light_rail', row_id, {_file_date('LLOC')}, stop_id_start_time, stop_seq, orig_stn, act_stn_dprt_time,
       route_id, direction, seat_capacity, occupancy_range FROM {_in_force('light_rail_feed')}
UNION ALL
SELECT 'ferry', row_id, {_file_date('FLOC')}, run_number, stop_seq, location, deprt_actual, route_desc, direction,
       capacity, occupancy_range FROM {_in_force('ferry_feed')}
UNION ALL
SELECT 'bus', row_id, {_file_date('BLOC')}, trip_id, transit_stop_sequence, transit_stop, actual_arrive_time, route,
       direction, total_capacity, occupancy_range FROM {_in_force('bus_feed')}"""

NEST_STOPS = f"""
SELECT {_K}, count(*)::INTEGER AS n_stops,
       list({{'seq': seq, 'stop': stop, 'event_time': event_time, 'row_id': row_id}} ORDER BY seq NULLS LAST, row_id)
         AS stops
FROM ({CONFORM_FEEDS}) WHERE trip_key IS NOT NULL GROUP BY {_K}"""

TRIP_ATTRIBUTES = f"""
WITH g AS (
  SELECT {_K},
         arg_min({{'l': line, 'd': direction, 'c': capacity}}, CASE WHEN mode = 'rail' THEN [0::BIGINT, 0::BIGINT, row_id]
                 ELSE {_SEQ_ORDER} END) AS f,
         arg_min(line, {_SEQ_ORDER}) FILTER (WHERE line IS NOT NULL) AS nl,
         arg_min(direction, {_SEQ_ORDER}) FILTER (WHERE direction IS NOT NULL) AS nd,
         arg_min(capacity, {_SEQ_ORDER}) FILTER (WHERE capacity IS NOT NULL) AS nc
  FROM ({CONFORM_FEEDS}) WHERE trip_key IS NOT NULL GROUP BY {_K})
SELECT {_K}, CASE WHEN mode = 'bus' THEN nl ELSE f.l END AS line,
       CASE WHEN mode = 'bus' THEN nd ELSE f.d END AS direction,
       CASE WHEN mode = 'bus' THEN nc ELSE f.c END AS capacity
FROM g"""

TRIP_START_TIME = f"""
WITH g AS (
  SELECT {_K}, min({_ts('event_time')}) FILTER (WHERE mode <> 'bus') AS ts,
         min(event_time) FILTER (WHERE mode = 'bus') AS clock
  FROM ({CONFORM_FEEDS}) WHERE trip_key IS NOT NULL GROUP BY {_K})
SELECT {_K}, CASE WHEN mode = 'bus' THEN clock ELSE strftime(ts, '%Y-%m-%d %H:%M:%S') END AS start_text,
       CASE WHEN mode = 'bus' THEN {_clock_ts('service_date', 'clock')} ELSE ts END AS start_ts
FROM g"""

PEAK_LOAD = f"""
SELECT {_K}, max(coalesce({_floor()}, 0))::INTEGER AS peak_load
FROM ({CONFORM_FEEDS}) WHERE trip_key IS NOT NULL GROUP BY {_K}"""

# --- validation -------------------------------------------------------------------------

_CHECKS = {
    "rail": ("RLOC", "trip_name", "node_seq_order", "act_stop_stn",
             ("act_stn_arrv_time", "act_stn_dprt_time", "pln_stn_dprt_time")),
    "light_rail": ("LLOC", "stop_id_start_time", "stop_seq", "orig_stn", ("act_stn_dprt_time",)),
    "ferry": ("FLOC", "run_number", "stop_seq", "location", ("deprt_actual",)),
    "bus": ("BLOC", "trip_id", "transit_stop_sequence", "transit_stop", ("schd_arrive_time", "actual_arrive_time")),
}


def _problem(mode: str) -> str:
    feed, trip, seq, stop, times = _CHECKS[mode]
    if mode == "bus":
        bad = [f"({t} IS NOT NULL AND NOT regexp_full_match({t}, '([0-3][0-9]|4[0-7]):[0-5][0-9]:[0-5][0-9]'))"
               for t in times]
    else:
        bad = [f"({t} IS NOT NULL AND {_ts(t)} IS NULL)" for t in times]
    return (f"CASE WHEN {_file_date(feed)} IS NULL THEN 'bad_file' WHEN {trip} IS NULL THEN 'no_trip' "
            f"WHEN {seq} IS NULL THEN 'no_seq' WHEN {stop} IS NULL THEN 'no_stop' "
            f"WHEN {' OR '.join(bad)} THEN 'bad_time' "
            f"WHEN occupancy_range IS NULL OR NOT regexp_full_match(occupancy_range, '[0-9]+-[0-9]+') THEN 'bad_range' END")


VALIDATE_FEEDS = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{m}' AS mode, row_id, feed_file, {_problem(m)} AS problem FROM {m}_feed) "
    f"WHERE problem IS NOT NULL" for m in _CHECKS)

FEED_QUALITY_REPORT = " UNION ALL ".join(f"""
SELECT '{m}' AS mode, file_date, problem, count(*) FILTER (WHERE problem IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE problem IS NOT NULL) / (SELECT count(*) FROM {m}_feed x
         WHERE {_file_date(c[0]).replace('feed_file', 'x.feed_file')} IS NOT DISTINCT FROM t.file_date) AS share
FROM (SELECT {_file_date(c[0])} AS file_date, {_problem(m)} AS problem FROM {m}_feed) t
WHERE problem IS NOT NULL GROUP BY file_date, problem""" for m, c in _CHECKS.items())

BACKFILL_TRIPS = ALL_TRIPS

LOAD_LOOKUPS_JSON = f"""
SELECT 'stop' AS kind, stop_id AS id, name, suburb, lat, lon FROM ({BUS_STOP_DIMENSION})
UNION ALL
SELECT 'route', route, long_name, NULL, NULL, NULL FROM ({BUS_ROUTE_DIMENSION})"""

SLIM_RAIL_EXPORT = f"""
SELECT row_id, {_file_date('RLOC')} AS service_date, act_stop_stn,
       coalesce(act_stn_dprt_time, act_stn_arrv_time, pln_stn_dprt_time) AS act_stn_dprt_time, segment_direction,
       trip_name, coalesce(c.code, trip_zone) AS trip_zone, orig_stn, dest_stn, node_seq_order,
       coalesce(seat_capacity, 0) AS seat_capacity, occupancy_range
FROM {_in_force('rail_feed')} r
LEFT JOIN (SELECT feed_name, code FROM line_names WHERE kind = 'line' AND mode = 'rail') c
  ON c.feed_name = r.trip_zone
WHERE contains(card_type, 'All card types') AND trip_name IS NOT NULL
  AND (reporting_line IS NULL OR reporting_line NOT IN (SELECT feed_name FROM line_names WHERE kind = 'regional'))"""

# Stop rows of every bus delivery (superseded ones included) in landing order:
# the first landed delivery naming a stop wins, then the least row_id.
UPSERT_STOP_DIMENSION = f"""
WITH r AS (
  SELECT b.*, {_file_date('BLOC')} AS service_date FROM bus_feed b
  WHERE (route IS NOT NULL OR route_variant IS NOT NULL)
    AND NOT (depot IS NOT DISTINCT FROM 'UNKNOWN' AND occupancy_range IS NOT DISTINCT FROM '0-20')
    AND trip_id IS NOT NULL AND transit_stop IS NOT NULL
    AND split_part(coalesce(route, route_variant), '-', 1) IN ({_PUBLIC_ROUTES})
),
f AS (
  SELECT transit_stop AS stop_id,
         arg_min({{'d': transit_stop_description, 's': suburb, 'la': latitude, 'lo': longitude}},
                 [epoch(landed_at)::BIGINT, epoch(service_date)::BIGINT, row_id]) AS v
  FROM r GROUP BY transit_stop
)
SELECT stop_id,
       CASE WHEN strpos(split_part(v.d, ',', 1), ' - ') > 0
            THEN substr(split_part(v.d, ',', 1), strpos(split_part(v.d, ',', 1), ' - ') + 3) END AS name,
       v.s AS suburb, v.la AS lat, v.lo AS lon
FROM f"""

_CALL_TS = f"CASE WHEN mode = 'bus' THEN {_clock_ts('service_date', 'actual')} ELSE event_ts END"
_CROWDED = f"{_band('peak_load', _eff())} IN ('red', 'maroon')"
_CALLS = f"""
WITH el AS (SELECT *, {_CALL_TS} AS ts, {_CROWDED} AS crowded FROM ({_ALL_EL})),
ends AS (SELECT {_K}, min(ts) AS first_at, max(ts) AS last_at FROM el GROUP BY {_K}),
calls AS (SELECT {_K}, stop, line, direction, peak_load, crowded, min(ts) AS at, max(load) AS load,
                 first_at < min(ts) AS arrives, last_at > min(ts) AS departs
          FROM el JOIN ends USING ({_K}) WHERE stop IS NOT NULL AND ts IS NOT NULL
          GROUP BY {_K}, stop, line, direction, peak_load, crowded, first_at, last_at)"""

SERVICE_HEADWAYS = f"""{_CALLS}
SELECT mode, line, direction, stop, hour("at")::INTEGER AS hour, count(*) AS trips, avg(gap) AS mean_gap, avg(load) AS mean_load
FROM (SELECT *, epoch("at") - epoch(lag("at") OVER (PARTITION BY mode, service_date, line, direction, stop ORDER BY "at")) AS gap
      FROM calls)
GROUP BY mode, line, direction, stop, hour("at") """

QUIETER_SERVICES = f"""{_CALLS}
SELECT c.mode, c.service_date, c.trip_key, c.stop, c.line, c.direction, c.at AS departs_at, c.peak_load,
       a.trip_key AS alt_trip_key, a.at AS alt_departs_at, a.peak_load AS alt_peak_load,
       (epoch(a.at) - epoch(c.at))::BIGINT AS shift_seconds
FROM calls c LEFT JOIN calls a
  ON a.departs AND NOT a.crowded AND a.mode = c.mode AND a.service_date = c.service_date AND a.line = c.line
     AND a.direction = c.direction AND a.stop = c.stop AND abs(epoch(a.at) - epoch(c.at)) <= 1800
WHERE c.departs AND c.crowded
QUALIFY row_number() OVER (PARTITION BY c.mode, c.service_date, c.trip_key, c.stop
                           ORDER BY abs(epoch(a.at) - epoch(c.at)), a.at DESC, a.trip_key) = 1"""

INTERCHANGE_WAITS = f"""{_CALLS},
met AS (
  SELECT a.mode, a.stop, a.line AS from_line, d.line AS to_line, d.direction AS to_direction,
         epoch(d.at) - epoch(a.at) AS wait, coalesce(d.crowded, false) AS crowded
  FROM calls a JOIN calls d ON a.arrives AND d.departs AND a.mode = d.mode AND a.service_date = d.service_date
       AND a.stop = d.stop AND a.line != d.line AND epoch(d.at) - epoch(a.at) BETWEEN 0 AND 3600
  QUALIFY row_number() OVER (PARTITION BY a.mode, a.service_date, a.stop, a.trip_key, d.line, d.direction
                             ORDER BY d.at, d.trip_key) = 1),
every AS (SELECT mode, stop, line AS from_line, count(*) AS arrivals FROM calls WHERE arrives GROUP BY mode, stop, line)
SELECT mode, stop, from_line, to_line, to_direction, arrivals, count(*) AS connections, avg(wait) AS mean_wait,
       count(*) FILTER (WHERE crowded) AS crowded
FROM met JOIN every USING (mode, stop, from_line)
GROUP BY mode, stop, from_line, to_line, to_direction, arrivals"""

NETWORK_LOAD_TIMELINE = f"""
WITH el AS (SELECT {_K}, line, coalesce({_eff()}, 0) AS room, pos, load0, {_CALL_TS} AS ts FROM ({_ALL_EL})),
legs AS (
  SELECT mode, line, room, ts, lead(ts) OVER w AS until, lead(load0) OVER w AS aboard FROM el
  WHERE ts >= service_date AND ts < service_date + INTERVAL 48 HOUR WINDOW w AS (PARTITION BY {_K} ORDER BY ts, pos))
SELECT mode, line, instant, count(*) AS trips, sum(aboard)::BIGINT AS aboard, sum(room)::BIGINT AS capacity
FROM (SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, ts), until, INTERVAL 15 MINUTE)) AS instant
      FROM legs WHERE until IS NOT NULL)
WHERE instant >= ts GROUP BY mode, line, instant"""

BOARDING_SURGES = f"""
WITH days AS (
  SELECT mode, stop, service_date, CASE WHEN isodow(service_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
         sum(greatest(next_load - load0, 0))::BIGINT AS boardings
  FROM ({_ALL_EL}) WHERE stop IS NOT NULL GROUP BY mode, stop, service_date)
SELECT mode, stop, service_date, day_type, boardings, usual, days
FROM (SELECT *, median(boardings) OVER w AS usual, count(*) OVER w AS days FROM days
      WINDOW w AS (PARTITION BY mode, stop, day_type))
WHERE boardings > 2 * usual"""


_ROOM = f"(CASE WHEN mode = 'bus' THEN capacity ELSE {_eff()} END)"
STORED_TRIP_CALLS = f"""
SELECT {_K}, pos, trip_name, line, direction, stop, CASE WHEN mode = 'bus' THEN d.name ELSE stop END AS stop_name,
       {_CALL_TS} AS visit_ts, load, peak_load, {_ROOM} AS effective_capacity, {_band('peak_load', _ROOM)} AS band
FROM ({_ALL_EL}) e LEFT JOIN ({BUS_STOP_DIMENSION}) d ON e.mode = 'bus' AND d.stop_id = e.stop"""

VEHICLE_BUNCHING = f"""{_CALLS},
gaps AS (SELECT *, hour("at") AS hour, epoch("at") - epoch(lag("at") OVER w) AS gap FROM calls
         WINDOW w AS (PARTITION BY mode, service_date, line, direction, stop ORDER BY "at", trip_key)),
marked AS (SELECT *, coalesce(gap <= 0.25 * avg(gap) OVER (PARTITION BY mode, line, direction, stop, hour), false) AS close FROM gaps),
runs AS (SELECT *, count(*) FILTER (WHERE NOT close) OVER (
           PARTITION BY mode, service_date, line, direction, stop ORDER BY "at", trip_key) AS run FROM marked)
SELECT mode, service_date, line, direction, stop, min("at") AS started_at, max("at") AS ended_at, count(*) AS vehicles,
       min(load) AS least_load, max(load) AS greatest_load
FROM runs GROUP BY mode, service_date, line, direction, stop, run HAVING count(*) > 1"""

USUAL_TRIP_LOAD = f"""
WITH calls AS (
  SELECT mode, trip_key, CASE WHEN isodow(service_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type, seq, stop,
         min(epoch({_CALL_TS}) - epoch(service_date::TIMESTAMP)) AS seconds, max(load) AS load, any_value({_eff()}) AS room
  FROM ({_ALL_EL}) GROUP BY mode, trip_key, service_date, seq, stop)
SELECT mode, trip_key, day_type, seq, stop, count(*) AS days, median(seconds)::DOUBLE AS usual_seconds,
       median(load)::DOUBLE AS usual_load, count(*) FILTER (WHERE {_band('load', 'room')} IN ('red', 'maroon')) AS crowded_days
FROM calls GROUP BY mode, trip_key, day_type, seq, stop"""

NEARBY_STOPS = f"""
WITH places AS (
  SELECT stop_id, TRY_CAST(trim(lat) AS DOUBLE) AS lat, TRY_CAST(trim(lon) AS DOUBLE) AS lon FROM ({BUS_STOP_DIMENSION})
  WHERE regexp_full_match(trim(lat), '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(trim(lon), '[+-]?[0-9]+([.][0-9]+)?')),
served AS (SELECT DISTINCT stop, line FROM ({_ALL_EL}) WHERE mode = 'bus' AND stop IS NOT NULL AND line IS NOT NULL),
pairs AS (
  SELECT a.stop_id, b.stop_id AS near_stop_id, 2 * 6371000 * asin(sqrt(
         sin((radians(a.lat) - radians(b.lat)) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin((radians(a.lon) - radians(b.lon)) / 2) ** 2)) AS metres
  FROM places a, places b WHERE a.stop_id != b.stop_id AND abs(a.lat) <= 90 AND abs(b.lat) <= 90)
SELECT stop_id, near_stop_id, metres, (SELECT count(*) FROM served s WHERE s.stop = near_stop_id AND NOT EXISTS (
         SELECT 1 FROM served o WHERE o.stop = stop_id AND o.line = s.line)) AS new_routes
FROM pairs WHERE metres <= 500"""

PUBLISH_VIEWER_FILES = f"""
SELECT CASE mode WHEN 'rail' THEN 'RLOC' WHEN 'light_rail' THEN 'LLOC' WHEN 'ferry' THEN 'FLOC' ELSE 'BLOC' END
         || strftime(service_date, '_%Y%m%d.json') || CASE WHEN mode = 'bus' THEN '.gz' ELSE '' END AS file_name,
       mode, service_date, count(*) AS trips, sum(coalesce(len(stops), 0))::BIGINT AS calls
FROM ({ALL_TRIPS}) WHERE service_date IS NOT NULL GROUP BY mode, service_date"""

REFERENCE_SQL = {
    "publish_viewer_files": PUBLISH_VIEWER_FILES,
    "vehicle_bunching": VEHICLE_BUNCHING,
    "usual_trip_load": USUAL_TRIP_LOAD,
    "nearby_stops": NEARBY_STOPS,
    "rail_trips": RAIL_TRIPS,
    "light_rail_trips": LIGHT_RAIL_TRIPS,
    "ferry_trips": FERRY_TRIPS,
    "bus_trips": BUS_TRIPS,
    "bus_stop_dimension": BUS_STOP_DIMENSION,
    "bus_route_dimension": BUS_ROUTE_DIMENSION,
    "public_route_set": PUBLIC_ROUTE_SET,
    "occupancy_floor": OCCUPANCY_FLOOR,
    "fill_departure_time": FILL_DEPARTURE_TIME,
    "fill_defaults": FILL_DEFAULTS,
    "resolve_route": RESOLVE_ROUTE,
    "drop_uninformative_rows": DROP_UNINFORMATIVE_ROWS,
    "keep_public_routes": KEEP_PUBLIC_ROUTES,
    "exclude_regional_lines": EXCLUDE_REGIONAL_LINES,
    "prefilter_rail_rows": PREFILTER_RAIL_ROWS,
    "filter_service_date": FILTER_SERVICE_DATE,
    "clean_stop_names": CLEAN_STOP_NAMES,
    "stop_name_from_description": STOP_NAME_FROM_DESCRIPTION,
    "map_line_codes": MAP_LINE_CODES,
    "service_timestamp": SERVICE_TIMESTAMP,
    "dedup_bus_stop_events": DEDUP_BUS_STOP_EVENTS,
    "delivery_audit": DELIVERY_AUDIT,
    "dataset_catalog": DATASET_CATALOG,
    "missing_days": MISSING_DAYS,
    "output_counts": OUTPUT_COUNTS,
    "explode_stops": EXPLODE_STOPS,
    "load_delta": LOAD_DELTA,
    "departure_load": DEPARTURE_LOAD,
    "load_band": LOAD_BAND,
    "delta_band": DELTA_BAND,
    "load_percent": LOAD_PERCENT,
    "display_labels": DISPLAY_LABELS,
    "time_labels": TIME_LABELS,
    "first_visit": FIRST_VISIT,
    "last_trip_per_name": LAST_TRIP_PER_NAME,
    "stop_trip_index": STOP_TRIP_INDEX,
    "route_trip_index": ROUTE_TRIP_INDEX,
    "station_list": STATION_LIST,
    "station_board": STATION_BOARD,
    "trip_profile": TRIP_PROFILE,
    "bus_trip_profile": BUS_TRIP_PROFILE,
    "attach_stop_names": ATTACH_STOP_NAMES,
    "endpoint_suburbs": ENDPOINT_SUBURBS,
    "route_board": ROUTE_BOARD,
    "trip_summary": TRIP_SUMMARY,
    "trips_for_keys": TRIPS_FOR_KEYS,
    "line_daily_crowding": LINE_DAILY_CROWDING,
    "top_boarding_stops": TOP_BOARDING_STOPS,
    "station_hourly_load": STATION_HOURLY_LOAD,
    "route_hourly_load": ROUTE_HOURLY_LOAD,
    "line_stop_load": LINE_STOP_LOAD,
    "bus_stop_delays": BUS_STOP_DELAYS,
    "downsample_bus_profile": DOWNSAMPLE_BUS_PROFILE,
    "empty_trip_flags": EMPTY_TRIP_FLAGS,
    "peak_load_series": PEAK_LOAD_SERIES,
    "route_labels": ROUTE_LABELS,
    "search_routes": SEARCH_ROUTES,
    "filter_board_facets": FILTER_BOARD_FACETS,
    "search_board_text": SEARCH_BOARD_TEXT,
    "facet_counts": FACET_COUNTS,
    "page_board": PAGE_BOARD,
    "shorten_trip_names": SHORTEN_TRIP_NAMES,
    "effective_capacity": EFFECTIVE_CAPACITY,
    "trip_endpoints": TRIP_ENDPOINTS,
    "title_case_suburbs": TITLE_CASE_SUBURBS,
    "conform_feeds": CONFORM_FEEDS,
    "nest_stops": NEST_STOPS,
    "trip_attributes": TRIP_ATTRIBUTES,
    "trip_start_time": TRIP_START_TIME,
    "peak_load": PEAK_LOAD,
    "validate_feeds": VALIDATE_FEEDS,
    "feed_quality_report": FEED_QUALITY_REPORT,
    "backfill_trips": BACKFILL_TRIPS,
    "load_lookups_json": LOAD_LOOKUPS_JSON,
    "slim_rail_export": SLIM_RAIL_EXPORT,
    "service_headways": SERVICE_HEADWAYS,
    "quieter_services": QUIETER_SERVICES,
    "interchange_waits": INTERCHANGE_WAITS,
    "network_load_timeline": NETWORK_LOAD_TIMELINE,
    "boarding_surges": BOARDING_SURGES,
    "stored_trip_calls": STORED_TRIP_CALLS,
}
