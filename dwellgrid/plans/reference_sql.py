"""Reference SQL (DuckDB dialect) stating what the core jobs return.

Each constant is a self-contained query over the raw tables registered as
views under their own names (gps_fixes, towns, ...).  The two order-dependent
rules, segment cutting and last_seed seeding, are written as recursive CTEs
that step through each user's fixes or each scope's ranked cells one row at a
time: slow, but an independent statement of the rule for tests.
"""

from __future__ import annotations

# Grid constants as DuckDB double expressions (1000e0 keeps them doubles).
_STEP = "(1000e0 / 3 / 111111)"
_COLS = 119999
_ROWS = 59999


def _dist(a1, o1, a2, o2):
    h = (f"(pow(sin((radians({a2}) - radians({a1})) / 2), 2) + cos(radians({a1})) * cos(radians({a2}))"
         f" * pow(sin((radians({o2}) - radians({o1})) / 2), 2))")
    c = f"(CASE WHEN {h} > 1 THEN 1e0 ELSE {h} END)"
    return f"(2 * 6378137e0 * atan2(sqrt({c}), sqrt(1 - {c})))"


def _trim(c):
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


_NUM = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

PARSED_FIELDS_SQL = f"""
SELECT seq, "time", lat AS lat_text, lon AS lon_text, alt, label, "user",
  CASE WHEN regexp_full_match({_trim('"user"')}, '[0-9]+')
       THEN TRY_CAST({_trim('"user"')} AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match("time", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime("time", '%Y-%m-%d %H:%M:%S') END AS ts,
  CASE WHEN regexp_full_match({_trim('lat')}, {_NUM}) AND isfinite(TRY_CAST({_trim('lat')} AS DOUBLE))
       THEN TRY_CAST({_trim('lat')} AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match({_trim('lon')}, {_NUM}) AND isfinite(TRY_CAST({_trim('lon')} AS DOUBLE))
       THEN TRY_CAST({_trim('lon')} AS DOUBLE) END AS lon
FROM gps_fixes
"""

VALID_FIXES_SQL = f"""
SELECT seq, user_id, ts, lat, lon, label FROM (
  SELECT *, row_number() OVER (PARTITION BY seq) AS copy_no FROM ({PARSED_FIELDS_SQL})
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
WHERE copy_no = 1
"""

PARSE_FIXES_SQL = VALID_FIXES_SQL


def _walk(rule: str) -> str:
    d = _dist("w.alat", "w.alon", "f.lat", "f.lon")
    if rule == "include":
        step = f"""
  SELECT f.user_id, f.rn,
    CASE WHEN w.is_exit THEN f.seq ELSE w.anchor_seq END,
    CASE WHEN w.is_exit THEN f.lat ELSE w.alat END,
    CASE WHEN w.is_exit THEN f.lon ELSE w.alon END,
    CASE WHEN w.is_exit THEN false ELSE {d} > 200 END"""
    else:
        step = f"""
  SELECT f.user_id, f.rn,
    CASE WHEN {d} > 200 THEN f.seq ELSE w.anchor_seq END,
    CASE WHEN {d} > 200 THEN f.lat ELSE w.alat END,
    CASE WHEN {d} > 200 THEN f.lon ELSE w.alon END,
    false"""
    return f"""
fx AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn FROM ({VALID_FIXES_SQL})
), walk(user_id, rn, anchor_seq, alat, alon, is_exit) AS (
  SELECT user_id, rn, seq, lat, lon, false FROM fx WHERE rn = 1
  UNION ALL{step}
  FROM walk w JOIN fx f ON f.user_id = w.user_id AND f.rn = w.rn + 1
), labelled AS (
  SELECT fx.*, walk.anchor_seq, walk.is_exit FROM walk JOIN fx USING (user_id, rn)
)"""


def _stays(rule: str) -> str:
    return f"""
WITH RECURSIVE {_walk(rule)}
SELECT user_id, min(ts) AS arrival, max(ts) AS leave, avg(lat) AS lat, avg(lon) AS lon,
       count(*) AS n_fixes, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS dwell_s
FROM labelled GROUP BY user_id, anchor_seq
HAVING epoch(max(ts)) - epoch(min(ts)) >= 1200
"""


STAY_POINTS_SQL = _stays("include")
STAY_POINTS_EXCLUDE_EXIT_SQL = _stays("exclude")

TRAJECTORY_SEGMENTS_SQL = f"""
WITH RECURSIVE {_walk("include")}
SELECT seq, user_id, ts,
       CAST(sum(CASE WHEN anchor_seq = seq THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY rn) - 1 AS BIGINT) AS segment_no,
       anchor_seq, is_exit
FROM labelled
"""

USER_ID_SPAN_SQL = f"SELECT max(user_id) + 1 AS user_id_span FROM ({VALID_FIXES_SQL})"


def _cells(stays_sql: str) -> str:
    return f"""
SELECT *, CAST(floor((lon + 180) / {_STEP}) AS BIGINT) AS cell_x,
          CAST(floor(abs(lat - 90) / {_STEP}) AS BIGINT) AS cell_y
FROM ({stays_sql})"""


STAY_CELLS_SQL = f"SELECT user_id, arrival, cell_x, cell_y FROM ({_cells(STAY_POINTS_SQL)})"


def _counts(stays_sql: str) -> str:
    return f"""
SELECT cell_x, cell_y, count(*) AS n_stays, sum(lat) AS sum_lat, sum(lon) AS sum_lon
FROM ({_cells(stays_sql)}) GROUP BY cell_x, cell_y"""


CELL_COUNTS_SQL = _counts(STAY_POINTS_SQL)

_SCOPE = {
    "one": "CAST(0 AS BIGINT)",
    "bands": "CAST(least(floor(cell_y / 14999), 3) AS BIGINT)",
    "hash": "((cell_x * 73856093 + cell_y * 19349663) % 1000003) % 4",
}


def _scoped(scopes: str, stays_sql: str = STAY_POINTS_SQL) -> str:
    return f"SELECT *, {_SCOPE[scopes]} AS scope_id FROM ({_counts(stays_sql)})"


CELL_BANDS_SQL = f"SELECT cell_x, cell_y, n_stays, scope_id FROM ({_scoped('bands')})"

RANK_CELLS_SQL = f"""
SELECT scope_id, cell_x, cell_y, n_stays,
       row_number() OVER (PARTITION BY scope_id ORDER BY n_stays DESC, cell_x, cell_y) AS cell_rank
FROM ({_scoped('bands')})"""


def _nb(ax, ay, bx, by):
    """b lies in the 3x3 block of a under the grid's wrap rule (C remainder)."""
    return (f"({bx} IN (({ax} - 1) % {_COLS}, {ax} % {_COLS}, ({ax} + 1) % {_COLS})"
            f" AND {by} IN (({ay} - 1) % {_ROWS}, {ay} % {_ROWS}, ({ay} + 1) % {_ROWS}))")


CELL_NEIGHBOURS_SQL = f"""
WITH c AS ({_scoped('bands')})
SELECT a.scope_id, a.cell_x, a.cell_y, b.cell_x AS nb_x, b.cell_y AS nb_y
FROM c a JOIN c b ON a.scope_id = b.scope_id AND {_nb('a.cell_x', 'a.cell_y', 'b.cell_x', 'b.cell_y')}"""


def _last_seed_cells(scopes: str) -> str:
    return f"""
WITH RECURSIVE c AS ({_scoped(scopes)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scope_id ORDER BY n_stays DESC, cell_x, cell_y) AS r FROM c
), walk(scope_id, r, sx, sy, is_seed) AS (
  SELECT scope_id, r, cell_x, cell_y, true FROM ranked WHERE r = 1
  UNION ALL
  SELECT k.scope_id, k.r,
    CASE WHEN {_nb('w.sx', 'w.sy', 'k.cell_x', 'k.cell_y')} THEN w.sx ELSE k.cell_x END,
    CASE WHEN {_nb('w.sx', 'w.sy', 'k.cell_x', 'k.cell_y')} THEN w.sy ELSE k.cell_y END,
    NOT {_nb('w.sx', 'w.sy', 'k.cell_x', 'k.cell_y')}
  FROM walk w JOIN ranked k ON k.scope_id = w.scope_id AND k.r = w.r + 1
), seeds AS (SELECT scope_id, sx AS seed_x, sy AS seed_y FROM walk WHERE is_seed)
SELECT s.scope_id, s.seed_x, s.seed_y, c.cell_x, c.cell_y
FROM seeds s JOIN c ON c.scope_id = s.scope_id AND {_nb('s.seed_x', 's.seed_y', 'c.cell_x', 'c.cell_y')}"""


def _xnb(ax, ay, bx, by):
    """Symmetric neighbour relation of the exclusive rule (x wraps mod cols+1)."""
    m = _COLS + 1
    return (f"({bx} IN ((({ax} - 1) % {m} + {m}) % {m}, {ax} % {m}, ({ax} + 1) % {m})"
            f" AND {by} BETWEEN {ay} - 1 AND {ay} + 1)")


def _exclusive_cells(scopes: str, stays_sql: str = STAY_POINTS_SQL) -> str:
    return f"""
WITH RECURSIVE c AS ({_scoped(scopes, stays_sql)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scope_id ORDER BY n_stays DESC, cell_x, cell_y) AS r FROM c
), walk(scope_id, r, cx, cy, seeds, is_seed) AS (
  SELECT scope_id, r, cell_x, cell_y, [{{'x': cell_x, 'y': cell_y}}], true FROM ranked WHERE r = 1
  UNION ALL
  SELECT k.scope_id, k.r, k.cell_x, k.cell_y,
    CASE WHEN len(list_filter(w.seeds, lambda s: {_xnb('s.x', 's.y', 'k.cell_x', 'k.cell_y')})) = 0
         THEN list_append(w.seeds, {{'x': k.cell_x, 'y': k.cell_y}}) ELSE w.seeds END,
    len(list_filter(w.seeds, lambda s: {_xnb('s.x', 's.y', 'k.cell_x', 'k.cell_y')})) = 0
  FROM walk w JOIN ranked k ON k.scope_id = w.scope_id AND k.r = w.r + 1
), seeds AS (
  SELECT w.scope_id, w.cx AS seed_x, w.cy AS seed_y, k.n_stays
  FROM walk w JOIN ranked k ON k.scope_id = w.scope_id AND k.r = w.r WHERE w.is_seed
), owner AS (
  SELECT c.scope_id, c.cell_x, c.cell_y, s.seed_x, s.seed_y,
    row_number() OVER (PARTITION BY c.scope_id, c.cell_x, c.cell_y
                       ORDER BY s.n_stays DESC, s.seed_x, s.seed_y) AS pick
  FROM c JOIN seeds s ON s.scope_id = c.scope_id
   AND ((s.seed_x = c.cell_x AND s.seed_y = c.cell_y) OR {_xnb('s.seed_x', 's.seed_y', 'c.cell_x', 'c.cell_y')})
)
SELECT scope_id, seed_x, seed_y, cell_x, cell_y FROM owner WHERE pick = 1"""


REGION_CELLS_LAST_SEED_SQL = _last_seed_cells("bands")
REGION_CELLS_EXCLUSIVE_SQL = f"SELECT seed_x, seed_y, cell_x, cell_y FROM ({_exclusive_cells('one')})"


def _regions(region_cells_sql: str, stays_sql: str = STAY_POINTS_SQL) -> str:
    return f"""
SELECT rc.scope_id, rc.seed_x, rc.seed_y, sum(k.sum_lat) / sum(k.n_stays) AS lat,
       sum(k.sum_lon) / sum(k.n_stays) AS lon, count(*) AS n_cells,
       CAST(sum(k.n_stays) AS BIGINT) AS n_stays, count(*) / 9e0 AS neighbour_ratio
FROM ({region_cells_sql}) rc JOIN ({_counts(stays_sql)}) k USING (cell_x, cell_y)
GROUP BY rc.scope_id, rc.seed_x, rc.seed_y HAVING sum(k.n_stays) >= 3"""


STAY_REGIONS_BANDED_SQL = _regions(_last_seed_cells("bands"))
STAY_REGIONS_GLOBAL_SQL = _regions(_last_seed_cells("one"))
STAY_REGIONS_HASHED_SQL = _regions(_last_seed_cells("hash"))
STAY_REGIONS_EXCLUSIVE_SQL = f"""
SELECT seed_x, seed_y, lat, lon, n_cells, n_stays, neighbour_ratio
FROM ({_regions(_exclusive_cells('one'))})"""

MEAN_NEIGHBOUR_RATIO_SQL = f"SELECT avg(neighbour_ratio) AS mean_neighbour_ratio FROM ({STAY_REGIONS_BANDED_SQL})"

RUN_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({STAY_POINTS_SQL})) AS n_stay_points,
       (SELECT count(*) FROM ({STAY_REGIONS_BANDED_SQL})) AS n_stay_regions,
       (SELECT avg(neighbour_ratio) FROM ({STAY_REGIONS_BANDED_SQL})) AS mean_neighbour_ratio"""

REGION_FOOTPRINTS_SQL = f"""
SELECT scope_id, seed_x, seed_y,
       lon - (600e0 / 111111) / 2 AS min_lon, lat - (600e0 / 111111) / 2 AS min_lat,
       lon + (600e0 / 111111) / 2 AS max_lon, lat + (600e0 / 111111) / 2 AS max_lat
FROM ({STAY_REGIONS_BANDED_SQL})"""

REGION_MEMBERS_SQL = f"""
WITH rc AS ({_last_seed_cells('bands')}), r AS ({STAY_REGIONS_BANDED_SQL})
SELECT rc.scope_id, rc.seed_x, rc.seed_y, s.user_id, s.arrival
FROM rc JOIN r USING (scope_id, seed_x, seed_y)
JOIN ({_cells(STAY_POINTS_SQL)}) s ON s.cell_x = rc.cell_x AND s.cell_y = rc.cell_y"""

EXCLUSIVE_STAY_MEMBERSHIP_SQL = f"""
WITH rc AS ({_exclusive_cells('one')}), r AS ({_regions(_exclusive_cells('one'))})
SELECT s.user_id, s.arrival, k.seed_x, k.seed_y
FROM ({_cells(STAY_POINTS_SQL)}) s
LEFT JOIN (SELECT rc.* FROM rc JOIN r USING (scope_id, seed_x, seed_y)) k
  ON s.cell_x = k.cell_x AND s.cell_y = k.cell_y"""

REGION_OVERLAPS_SQL = f"""
WITH rc AS ({_last_seed_cells('bands')}), r AS ({STAY_REGIONS_BANDED_SQL}),
kept AS (SELECT rc.* FROM rc JOIN r USING (scope_id, seed_x, seed_y)),
k AS ({CELL_COUNTS_SQL})
SELECT a.scope_id, a.seed_x AS a_seed_x, a.seed_y AS a_seed_y, b.seed_x AS b_seed_x, b.seed_y AS b_seed_y,
       count(*) AS shared_cells, CAST(sum(k.n_stays) AS BIGINT) AS shared_stays
FROM kept a JOIN kept b ON a.scope_id = b.scope_id AND a.cell_x = b.cell_x AND a.cell_y = b.cell_y
  AND (a.seed_x < b.seed_x OR (a.seed_x = b.seed_x AND a.seed_y < b.seed_y))
JOIN k ON k.cell_x = a.cell_x AND k.cell_y = a.cell_y
GROUP BY ALL"""

FIX_CELL_DENSITY_SQL = f"""
SELECT CAST(floor((lon + 180) / {_STEP}) AS BIGINT) AS cell_x,
       CAST(floor(abs(lat - 90) / {_STEP}) AS BIGINT) AS cell_y,
       count(*) AS n_fixes, count(DISTINCT user_id) AS n_users
FROM ({VALID_FIXES_SQL}) GROUP BY ALL"""

REFERENCE_SQL = {
    "parse_fixes": PARSE_FIXES_SQL,
    "stay_points": STAY_POINTS_SQL,
    "stay_points_exclude_exit": STAY_POINTS_EXCLUDE_EXIT_SQL,
    "trajectory_segments": TRAJECTORY_SEGMENTS_SQL,
    "stay_points_by_user_range": STAY_POINTS_SQL,
    "user_id_span": USER_ID_SPAN_SQL,
    "stay_cells": STAY_CELLS_SQL,
    "cell_counts": CELL_COUNTS_SQL,
    "cell_bands": CELL_BANDS_SQL,
    "rank_cells": RANK_CELLS_SQL,
    "cell_neighbours": CELL_NEIGHBOURS_SQL,
    "region_cells_last_seed": REGION_CELLS_LAST_SEED_SQL,
    "region_cells_exclusive": REGION_CELLS_EXCLUSIVE_SQL,
    "stay_regions_banded": STAY_REGIONS_BANDED_SQL,
    "stay_regions_global": STAY_REGIONS_GLOBAL_SQL,
    "stay_regions_hashed": STAY_REGIONS_HASHED_SQL,
    "stay_regions_exclusive": STAY_REGIONS_EXCLUSIVE_SQL,
    "mean_neighbour_ratio": MEAN_NEIGHBOUR_RATIO_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "region_footprints": REGION_FOOTPRINTS_SQL,
    "region_members": REGION_MEMBERS_SQL,
    "exclusive_stay_membership": EXCLUSIVE_STAY_MEMBERSHIP_SQL,
    "region_overlaps": REGION_OVERLAPS_SQL,
    "fix_cell_density": FIX_CELL_DENSITY_SQL,
}
