"""Reference SQL (DuckDB dialect) stating what the analysis jobs return."""

from __future__ import annotations

from dwellgrid.plans.reference_sql import (
    STAY_POINTS_SQL, STAY_REGIONS_BANDED_SQL, VALID_FIXES_SQL, PARSED_FIELDS_SQL, _dist,
    _STEP, _exclusive_cells, _regions, _cells,
)

_EXCL_CELLS = _exclusive_cells("one")
_EXCL_REGIONS = _regions(_EXCL_CELLS)

_MEMBERSHIP = f"""
SELECT s.*, k.seed_x, k.seed_y
FROM ({_cells(STAY_POINTS_SQL)}) s
LEFT JOIN (SELECT rc.* FROM ({_EXCL_CELLS}) rc JOIN ({_EXCL_REGIONS}) r USING (scope_id, seed_x, seed_y)) k
  ON s.cell_x = k.cell_x AND s.cell_y = k.cell_y"""

USER_REGION_VISITS_SQL = f"""
SELECT user_id, seed_x, seed_y, count(*) AS n_visits, CAST(sum(dwell_s) AS BIGINT) AS dwell_s,
       min(arrival) AS first_arrival, max(leave) AS last_leave
FROM ({_MEMBERSHIP}) WHERE seed_x IS NOT NULL GROUP BY ALL"""

REGION_POPULARITY_SQL = f"""
SELECT r.seed_x, r.seed_y, r.lat, r.lon, count(v.user_id) AS n_users,
       CAST(coalesce(sum(v.n_visits), 0) AS BIGINT) AS n_visits, CAST(coalesce(sum(v.dwell_s), 0) AS BIGINT) AS dwell_s
FROM ({_EXCL_REGIONS}) r LEFT JOIN ({USER_REGION_VISITS_SQL}) v USING (seed_x, seed_y)
GROUP BY r.seed_x, r.seed_y, r.lat, r.lon"""

TOP_REGIONS_PER_TOWN_SQL = f"""
SELECT * FROM (
  SELECT t.town_id, CAST(row_number() OVER (PARTITION BY t.town_id
           ORDER BY p.n_users DESC, p.n_visits DESC, p.seed_x, p.seed_y) AS INTEGER) AS region_rank,
         p.seed_x, p.seed_y, p.n_users, p.n_visits
  FROM ({REGION_POPULARITY_SQL}) p JOIN towns t
    ON p.lat BETWEEN t.min_lat AND t.max_lat AND p.lon BETWEEN t.min_lon AND t.max_lon)
WHERE region_rank <= 10"""

_TRIPS = f"""
SELECT * FROM (
  SELECT user_id, arrival AS from_arrival, lead(arrival) OVER w AS to_arrival, leave AS depart,
         lead(arrival) OVER w AS arrive,
         CAST(epoch(lead(arrival) OVER w) - epoch(leave) AS BIGINT) AS travel_s,
         {_dist('lat', 'lon', 'lead(lat) OVER w', 'lead(lon) OVER w')} AS dist_m
  FROM ({STAY_POINTS_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY arrival))
WHERE to_arrival IS NOT NULL"""

TRIPS_BETWEEN_STAYS_SQL = _TRIPS

REGION_TRANSITIONS_SQL = f"""
WITH m AS ({_MEMBERSHIP})
SELECT a.seed_x AS from_seed_x, a.seed_y AS from_seed_y, b.seed_x AS to_seed_x, b.seed_y AS to_seed_y,
       count(*) AS n_transitions, count(DISTINCT t.user_id) AS n_users
FROM ({_TRIPS}) t
JOIN m a ON a.user_id = t.user_id AND a.arrival = t.from_arrival
JOIN m b ON b.user_id = t.user_id AND b.arrival = t.to_arrival
WHERE a.seed_x IS NOT NULL AND b.seed_x IS NOT NULL AND (a.seed_x <> b.seed_x OR a.seed_y <> b.seed_y)
GROUP BY ALL"""

STAY_START_HOUR_PROFILE_SQL = f"""
SELECT CAST(isodow(arrival) AS INTEGER) AS weekday, CAST(hour(arrival) AS INTEGER) AS hour,
       count(*) AS n_stays, count(DISTINCT user_id) AS n_users, avg(dwell_s) AS mean_dwell_s
FROM ({STAY_POINTS_SQL}) GROUP BY ALL"""

RADIUS_OF_GYRATION_SQL = f"""
WITH s AS ({STAY_POINTS_SQL}),
c AS (SELECT user_id, count(*) AS n_stays, avg(lat) AS centre_lat, avg(lon) AS centre_lon FROM s GROUP BY user_id)
SELECT c.user_id, c.n_stays, c.centre_lat, c.centre_lon,
       sqrt(avg(pow({_dist('s.lat', 's.lon', 'c.centre_lat', 'c.centre_lon')}, 2))) AS rog_m
FROM s JOIN c USING (user_id) GROUP BY ALL"""

REGION_MAP_LAYER_SQL = f"""
SELECT t.town_id, r.scope_id, r.seed_x, r.seed_y,
       r.lon - (600e0 / 111111) / 2 AS min_lon, r.lat - (600e0 / 111111) / 2 AS min_lat,
       r.lon + (600e0 / 111111) / 2 AS max_lon, r.lat + (600e0 / 111111) / 2 AS max_lat
FROM ({STAY_REGIONS_BANDED_SQL}) r JOIN towns t
  ON r.lat BETWEEN t.min_lat AND t.max_lat AND r.lon BETWEEN t.min_lon AND t.max_lon"""

CLEAN_ACTIVITY_NOTES_SQL = """
SELECT note_id, user_id, noted_at, lat, lon,
       nullif(lower(regexp_replace(activity, '^\\s+|\\s+$', '', 'g')), '') AS activity, rating, body
FROM (SELECT *, row_number() OVER (PARTITION BY note_id) AS k FROM activity_notes) WHERE k = 1"""

REGION_ACTIVITY_PROFILE_SQL = f"""
SELECT r.seed_x, r.seed_y, n.activity, count(*) AS n_notes, count(DISTINCT n.user_id) AS n_users,
       avg(n.rating) AS mean_rating
FROM ({_EXCL_REGIONS}) r JOIN ({CLEAN_ACTIVITY_NOTES_SQL}) n
  ON n.lat BETWEEN r.lat - (600e0 / 111111) / 2 AND r.lat + (600e0 / 111111) / 2
 AND n.lon BETWEEN r.lon - (600e0 / 111111) / 2 AND r.lon + (600e0 / 111111) / 2
WHERE n.activity IS NOT NULL
GROUP BY ALL"""

NOTES_AT_STAYS_SQL = f"""
SELECT n.note_id, n.user_id, min(s.arrival) AS arrival
FROM ({CLEAN_ACTIVITY_NOTES_SQL}) n LEFT JOIN ({STAY_POINTS_SQL}) s
  ON s.user_id = n.user_id AND n.noted_at BETWEEN s.arrival AND s.leave
GROUP BY n.note_id, n.user_id"""

FIXES_IN_TOWN_BOUNDS_SQL = f"""
SELECT f.seq, f.user_id, f.ts, f.lat, f.lon, t.town_id
FROM ({VALID_FIXES_SQL}) f JOIN towns t
  ON f.lat BETWEEN t.min_lat AND t.max_lat AND f.lon BETWEEN t.min_lon AND t.max_lon"""

TOWN_SUMMARY_SQL = f"""
SELECT t.town_id, t.name,
  (SELECT count(*) FROM participants p WHERE p.town_id = t.town_id) AS n_participants,
  (SELECT count(*) FROM ({FIXES_IN_TOWN_BOUNDS_SQL}) f WHERE f.town_id = t.town_id) AS n_fixes,
  (SELECT count(*) FROM ({STAY_POINTS_SQL}) s
    WHERE s.lat BETWEEN t.min_lat AND t.max_lat AND s.lon BETWEEN t.min_lon AND t.max_lon) AS n_stays,
  (SELECT count(*) FROM ({_EXCL_REGIONS}) r
    WHERE r.lat BETWEEN t.min_lat AND t.max_lat AND r.lon BETWEEN t.min_lon AND t.max_lon) AS n_regions
FROM towns t"""

ORPHAN_USERS_SQL = f"""
WITH f AS (SELECT user_id, count(*) AS n FROM ({VALID_FIXES_SQL}) GROUP BY user_id)
SELECT f.user_id, 'no_participant' AS side, f.n AS n_fixes FROM f
 WHERE f.user_id NOT IN (SELECT user_id FROM participants)
UNION ALL
SELECT p.user_id, 'no_fixes', 0 FROM participants p WHERE p.user_id NOT IN (SELECT user_id FROM f)"""

_STEPS = f"""
SELECT seq, user_id, lag(seq) OVER w AS prev_seq,
       {_dist('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')} AS dist_m,
       CAST(epoch(ts) - epoch(lag(ts) OVER w) AS BIGINT) AS dt_s
FROM ({VALID_FIXES_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)"""

STEP_SPEEDS_SQL = f"""
SELECT seq, user_id, prev_seq, dist_m, dt_s, CASE WHEN dt_s <> 0 THEN dist_m / dt_s END AS speed_mps
FROM ({_STEPS})"""

SPEED_OUTLIERS_SQL = f"""
SELECT seq, user_id, dist_m, dt_s, speed_mps FROM ({STEP_SPEEDS_SQL})
WHERE prev_seq IS NOT NULL AND (speed_mps > 70 OR (dt_s = 0 AND dist_m > 70))"""

TRACKS_SPLIT_BY_GAP_SQL = f"""
WITH g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1200 THEN 1 ELSE 0 END AS st
  FROM ({VALID_FIXES_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), p AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, seq) - 1 AS piece_no FROM g)
SELECT user_id, CAST(piece_no AS BIGINT) AS piece_no, arg_min(seq, (ts, seq)) AS first_seq,
       arg_max(seq, (ts, seq)) AS last_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_fixes
FROM p GROUP BY user_id, piece_no"""

TRANSPORT_MODE_RUNS_SQL = f"""
WITH m AS (
  SELECT *, nullif(lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')), '') AS mode FROM ({VALID_FIXES_SQL})
), g AS (
  SELECT *, lag(mode) OVER w AS pm, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM m WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), s AS (
  SELECT *, CASE WHEN mode IS NOT NULL AND (pm IS NULL OR pm <> mode) THEN 1 ELSE 0 END AS st FROM g
), r AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, seq) AS run FROM s)
SELECT user_id, arg_min(seq, (ts, seq)) AS first_seq, min(mode) AS mode, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_fixes, sum(CASE WHEN st = 0 THEN {_dist('plat', 'plon', 'lat', 'lon')} ELSE 0 END) AS length_m,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_s
FROM r WHERE mode IS NOT NULL GROUP BY user_id, run"""

USER_DAILY_MOBILITY_SQL = f"""
WITH g AS (
  SELECT user_id, CAST(ts AS DATE) AS day, lag(ts) OVER w AS pts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon,
         lat, lon FROM ({VALID_FIXES_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), f AS (
  SELECT user_id, day, count(*) AS n_fixes,
         sum(CASE WHEN pts IS NOT NULL AND CAST(pts AS DATE) = day THEN {_dist('plat', 'plon', 'lat', 'lon')} ELSE 0 END)
           AS path_m
  FROM g GROUP BY ALL
), s AS (SELECT user_id, CAST(arrival AS DATE) AS day, count(*) AS n_stays, sum(dwell_s) AS stay_s
         FROM ({STAY_POINTS_SQL}) GROUP BY ALL)
SELECT f.user_id, f.day, f.n_fixes, f.path_m, coalesce(s.n_stays, 0) AS n_stays,
       CAST(coalesce(s.stay_s, 0) AS BIGINT) AS stay_s
FROM f LEFT JOIN s USING (user_id, day)"""

FIX_QUALITY_REPORT_SQL = f"""
WITH p AS ({PARSED_FIELDS_SQL}),
v AS (SELECT DISTINCT seq, lat, lon FROM p
      WHERE user_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT * FROM (VALUES
  ('bad_time', (SELECT count(*) FROM p WHERE ts IS NULL)),
  ('bad_lat', (SELECT count(*) FROM p WHERE lat IS NULL)),
  ('bad_lon', (SELECT count(*) FROM p WHERE lon IS NULL)),
  ('bad_user', (SELECT count(*) FROM p WHERE user_id IS NULL)),
  ('repeated', (SELECT count(*) - count(DISTINCT seq) FROM p)),
  ('out_of_range', (SELECT count(DISTINCT seq) FROM v WHERE abs(lat) > 90 OR abs(lon) > 180)),
  ('zero_position', (SELECT count(DISTINCT seq) FROM v WHERE lat = 0 AND lon = 0))
) AS t(kind, n_rows)"""

DEVICE_INTERVAL_AUDIT_SQL = f"""
WITH g AS (
  SELECT user_id, CAST(epoch(ts) - epoch(lag(ts) OVER w) AS BIGINT) AS gap
  FROM ({VALID_FIXES_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), n AS (SELECT user_id, count(*) AS n FROM ({VALID_FIXES_SQL}) GROUP BY user_id),
k AS (SELECT user_id, gap, row_number() OVER (PARTITION BY user_id ORDER BY gap) AS r,
             count(*) OVER (PARTITION BY user_id) AS c FROM g WHERE gap BETWEEN 1 AND 600),
m AS (SELECT user_id, min(c) AS n_gaps, min(CASE WHEN r * 2 >= c THEN gap END) AS observed_s FROM k GROUP BY user_id)
SELECT p.user_id, p.device, p.sampling_s, coalesce(m.n_gaps, 0) AS n_gaps, m.observed_s,
       m.observed_s <> p.sampling_s AS mismatch
FROM participants p JOIN n ON n.user_id = p.user_id AND n.n >= 2 LEFT JOIN m ON m.user_id = p.user_id"""

USER_TRAJECTORY_DAYS_SQL = f"""
SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS n_fixes,
       list({{'ts': ts, 'seq': seq, 'lat': lat, 'lon': lon}} ORDER BY ts, seq) AS track
FROM ({VALID_FIXES_SQL}) GROUP BY user_id, CAST(ts AS DATE)"""

HOME_CELLS_SQL = f"""
WITH night AS (
  SELECT f.user_id, f.ts + t.utc_offset_min * INTERVAL 1 MINUTE AS local,
         CAST(floor((f.lon + 180) / {_STEP}) AS BIGINT) AS cell_x, CAST(floor(abs(f.lat - 90) / {_STEP}) AS BIGINT) AS cell_y
  FROM ({VALID_FIXES_SQL}) f JOIN participants p USING (user_id) JOIN towns t USING (town_id)
  WHERE hour(local) >= 22 OR hour(local) < 6),
cell AS (
  SELECT user_id, cell_x, cell_y, count(DISTINCT CAST(local + INTERVAL 2 HOUR AS DATE)) AS n_nights, count(*) AS n
  FROM night GROUP BY ALL)
SELECT user_id, cell_x, cell_y, n_nights, nights_logged
FROM cell JOIN (SELECT user_id, count(DISTINCT CAST(local + INTERVAL 2 HOUR AS DATE)) AS nights_logged FROM night GROUP BY ALL) USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_nights DESC, n DESC, cell_x, cell_y) = 1"""

def _region_turnover(years: range) -> str:
    """Regions of each of ``years``, which must hold all stays."""
    def cells(year: int) -> str:
        return _exclusive_cells("one", f"SELECT * FROM s WHERE year(arrival) = {year}")

    regions = " UNION ALL ".join(
        f"SELECT {y} AS year, * FROM ({_regions(cells(y), f'SELECT * FROM s WHERE year(arrival) = {y}')})" for y in years)
    members = " UNION ALL ".join(f"SELECT {y} AS year, * FROM ({cells(y)})" for y in years)
    shared = """CASE WHEN EXISTS (SELECT 1 FROM s WHERE year(arrival) = r.year {0} 1) THEN
      (SELECT count(*) FROM k a JOIN k b ON b.year = a.year {0} 1 AND a.cell_x = b.cell_x AND a.cell_y = b.cell_y
       WHERE a.year = r.year AND a.seed_x = r.seed_x AND a.seed_y = r.seed_y) END"""
    return f"""
WITH s AS MATERIALIZED ({STAY_POINTS_SQL}), r AS MATERIALIZED ({regions}), m AS MATERIALIZED ({members}),
k AS MATERIALIZED (SELECT m.* FROM m SEMI JOIN r USING (year, seed_x, seed_y))
SELECT year, seed_x, seed_y, lat, lon, n_cells, n_stays,
       {shared.format('-')} AS cells_before, {shared.format('+')} AS cells_after
FROM r"""


REGION_TURNOVER_SQL = _region_turnover(range(2020, 2025))

ENCOUNTERS_SQL = f"""
WITH f AS MATERIALIZED (SELECT user_id, ts, lat, lon FROM ({VALID_FIXES_SQL}) WHERE lat <> 0 OR lon <> 0),
close AS MATERIALIZED (
  SELECT a.user_id AS user_a, b.user_id AS user_b, a.ts AS a_ts, b.ts AS b_ts
  FROM f a JOIN f b ON a.user_id < b.user_id AND b.ts BETWEEN a.ts - INTERVAL 60 SECOND AND a.ts + INTERVAL 60 SECOND
  WHERE {_dist('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 200),
times AS (SELECT user_a, user_b, a_ts AS ts FROM close UNION SELECT user_a, user_b, b_ts FROM close),
cut AS (SELECT *, coalesce(epoch(ts) - epoch(lag(ts) OVER w) > 1200, true) AS starts FROM times
        WINDOW w AS (PARTITION BY user_a, user_b ORDER BY ts)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_a, user_b ORDER BY ts) AS n FROM cut)
SELECT user_a, user_b, min(ts) AS start_ts, max(ts) AS end_ts FROM numbered GROUP BY user_a, user_b, n"""

USER_SIMILARITY_SQL = f"""
WITH v AS MATERIALIZED ({USER_REGION_VISITS_SQL}),
size AS (SELECT user_id, sqrt(sum(n_visits * n_visits)) AS length FROM v GROUP BY user_id),
dot AS (SELECT a.user_id, b.user_id AS other_id, sum(a.n_visits * b.n_visits) AS dot
        FROM v a JOIN v b ON a.seed_x = b.seed_x AND a.seed_y = b.seed_y AND a.user_id <> b.user_id GROUP BY ALL)
SELECT user_id, other_id, dot / (s.length * o.length) AS similarity
FROM dot JOIN size s USING (user_id) JOIN size o ON o.user_id = other_id
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 12) DESC, other_id) <= 10"""

ANALYSES_SQL = {
    "region_turnover": REGION_TURNOVER_SQL,
    "encounters": ENCOUNTERS_SQL,
    "home_cells": HOME_CELLS_SQL,
    "user_region_visits": USER_REGION_VISITS_SQL,
    "region_popularity": REGION_POPULARITY_SQL,
    "top_regions_per_town": TOP_REGIONS_PER_TOWN_SQL,
    "trips_between_stays": TRIPS_BETWEEN_STAYS_SQL,
    "region_transitions": REGION_TRANSITIONS_SQL,
    "stay_start_hour_profile": STAY_START_HOUR_PROFILE_SQL,
    "radius_of_gyration": RADIUS_OF_GYRATION_SQL,
    "region_map_layer": REGION_MAP_LAYER_SQL,
    "clean_activity_notes": CLEAN_ACTIVITY_NOTES_SQL,
    "region_activity_profile": REGION_ACTIVITY_PROFILE_SQL,
    "notes_at_stays": NOTES_AT_STAYS_SQL,
    "fixes_in_town_bounds": FIXES_IN_TOWN_BOUNDS_SQL,
    "town_summary": TOWN_SUMMARY_SQL,
    "orphan_users": ORPHAN_USERS_SQL,
    "step_speeds": STEP_SPEEDS_SQL,
    "speed_outliers": SPEED_OUTLIERS_SQL,
    "tracks_split_by_gap": TRACKS_SPLIT_BY_GAP_SQL,
    "transport_mode_runs": TRANSPORT_MODE_RUNS_SQL,
    "user_daily_mobility": USER_DAILY_MOBILITY_SQL,
    "fix_quality_report": FIX_QUALITY_REPORT_SQL,
    "device_interval_audit": DEVICE_INTERVAL_AUDIT_SQL,
}
