"""Suggested activities and the recommendation backtest, on made-up notes and visits."""

import datetime as dt
import random

from dwellgrid.plans.learning import hidden_region_ranks, region_recommendation_backtest, suggested_activities

NOTES = "note_id long, user_id long, noted_at timestamp, lat double, lon double, activity string, rating int, body string"
VISITS = "user_id long, seed_x long, seed_y long, n_visits long, first_arrival timestamp"
DAY = dt.datetime(2022, 5, 1, 12)


def test_activities_are_learned_from_words_of_any_script(spark):
    words = {"dining": ["soup", "sopa", "汤"], "sports": ["goal", "partido", "球"], "study": ["exam", "prüfung", "书"]}
    rng = random.Random(2)
    notes = []
    for note in range(300):
        tag = rng.choice(sorted(words))
        body = rng.choice(["the {} today", "hoy {} otra vez", "今天{}很好"]).format(rng.choice(words[tag]))
        notes.append((note, note % 7, DAY, None, None, None if note % 11 == 0 else tag, None, body))
    notes.append((999, 1, DAY, 1.0, 2.0, None, 3, ""))
    got = {r.note_id: r for r in suggested_activities(spark.createDataFrame(notes, NOTES)).collect()}
    assert got.keys() == {n[0] for n in notes if n[5] is None or n[0] % 5 == 0}
    assert all(r.predicted in words for r in got.values())
    held_out = [r for r in got.values() if r.activity]
    assert sum(r.activity == r.predicted for r in held_out) >= 0.9 * len(held_out)


def test_no_tagged_note_gives_no_suggestion(spark):
    notes = [(1, 1, DAY, None, None, None, None, "a"), (5, 1, DAY, None, None, "home", None, "b")]
    got = suggested_activities(spark.createDataFrame(notes, NOTES)).collect()
    assert sorted(map(tuple, got)) == [(1, None, None), (5, "home", None)]


def test_hidden_regions_in_both_lists(spark):
    # Users of one town visit its 15 regions; the regions of town 0 have the most visitors.
    rng = random.Random(8)
    visits = []
    for user in range(90):
        town = 0 if user < 40 else 1 + user % 2
        for day, place in enumerate(rng.sample(range(15), 8)):
            visits.append((user, 100 * town + place, town, rng.randrange(1, 5), DAY + dt.timedelta(days=day)))
    visits.append((500, 3, 0, 1, DAY))  # nothing to hide
    got = {r.user_id: r for r in hidden_region_ranks(spark.createDataFrame(visits, VISITS)).collect()}
    assert got.keys() == set(range(90))

    last = {v[0]: v[1:3] for v in visits if v[0] != 500}
    left = [(v[0], v[1:3]) for v in visits if v[0] == 500 or last[v[0]] != v[1:3]]
    n_users = {}
    for _, region in left:
        n_users[region] = n_users.get(region, 0) + 1
    for user, row in got.items():
        own = {region for u, region in left if u == user}
        popular = sorted(n_users.keys() - own, key=lambda r: (-n_users[r], r))[:10]
        assert (row.seed_x, row.seed_y) == last[user]
        assert row.popular_rank == (popular.index(last[user]) + 1 if last[user] in popular else None)
    found = [sum(getattr(r, name) is not None for r in got.values()) for name in ("popular_rank", "model_rank")]
    assert found[1] >= 1.3 * found[0]


def test_nothing_to_hide(spark):
    assert hidden_region_ranks(spark.createDataFrame([(1, 1, 1, 1, DAY)], VISITS)).collect() == []


def test_report_of_the_backtest(spark, data_root, tmp_path):
    for folder in ("sf0.001", "sf0.01"):
        ranks = region_recommendation_backtest(spark, f"{data_root}/{folder}", str(tmp_path / folder)).collect()
        report = spark.read.json(str(tmp_path / folder)).first().asDict()
        assert report["hidden"] == len(ranks)
        if ranks:
            assert report["model_share"] == sum(r.model_rank is not None for r in ranks) / len(ranks)
