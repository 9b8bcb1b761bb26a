"""Golden cases of the segment-cutting rule on one user's track (no Spark)."""

import numpy as np
import pytest

from dwellgrid.operators.segments import scan_track

# (seconds, latitude) fixes of one user at longitude 116, and the expected stays
# (latitude rounded to 6 places, arrival second, leave second) for each rule.
CASES = {
    "exit_fix": ([(0, 40), (600, 40.001), (1200, 40), (1500, 40.011), (1800, 40.011), (3000, 40.011)],
                 [(40.003, 0, 1500), (40.011, 1800, 3000)], [(40.000333, 0, 1200), (40.011, 1500, 3000)]),
    "jump": ([(0, 40), (3600, 41)], [(40.5, 0, 3600)], []),
    "too_short": ([(0, 40), (1199, 40)], [], []),
    "exact_dwell": ([(0, 40), (1200, 40)], [(40, 0, 1200)], [(40, 0, 1200)]),
    "just_inside": ([(0, 40), (600, 40.00179), (1200, 40)], [(40.000597, 0, 1200)], [(40.000597, 0, 1200)]),
    "just_outside": ([(0, 40), (600, 40.0018), (1200, 40)], [], []),
    "drift": ([(0, 40), (600, 40.001), (1200, 40.002), (1800, 40.003), (2400, 40.004), (3000, 40.005)],
              [(40.001, 0, 1200), (40.004, 1800, 3000)], []),
    "one_fix": ([(0, 40)], [], []),
}


def stays(fixes, rule):
    t = np.array([f[0] for f in fixes], dtype=float)
    lat = np.array([f[1] for f in fixes], dtype=float)
    lon = np.full(len(fixes), 116.0)
    idx, _, _ = scan_track(lat, lon, np.arange(len(fixes)), rule)
    out = []
    for a in np.unique(idx):
        m = idx == a
        if t[m].max() - t[m].min() >= 1200:
            out.append((round(lat[m].mean(), 6), int(t[m].min()), int(t[m].max())))
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_include_rule(name):
    fixes, include, _ = CASES[name]
    assert stays(fixes, "include") == include


@pytest.mark.parametrize("name", sorted(CASES))
def test_exclude_rule(name):
    fixes, _, exclude = CASES[name]
    assert stays(fixes, "exclude") == exclude


def test_resume_from_entry_matches_whole_scan():
    rng = np.random.default_rng(7)
    lat = 40 + np.cumsum(rng.normal(0, 0.0008, 500))
    lon = 116 + np.cumsum(rng.normal(0, 0.0008, 500))
    seq = np.arange(500)
    whole, _, _ = scan_track(lat, lon, seq, "include")
    cut = 200
    a = whole[cut]
    if whole[cut - 1] != a or a == cut:  # pick an entry that is an open anchor
        return
    part, _, _ = scan_track(lat[cut:], lon[cut:], seq[cut:], "include", entry=(a, lat[a], lon[a]))
    assert np.array_equal(np.where(part < 0, a, part + cut), whole[cut:])


def test_unknown_rule_rejected():
    with pytest.raises(ValueError):
        scan_track(np.zeros(1), np.zeros(1), np.zeros(1), "sideways")
