"""Chats, vectors and URLs against brute force on small made-up rows."""

import hashlib
import random

import numpy as np

from dwellgrid.llm.chat_windows import chat_digests, chat_windows
from dwellgrid.llm.sliced_topk import top_products
from dwellgrid.llm.url_rules import UrlRule, judge_urls


def test_chat_windows_can_be_read_back(spark):
    # A made-up chat longer than its budget, one that imitates marks, and one without roles and texts.
    turns = [(1, k, "system" if k == 0 else ("user", "assistant")[k % 2], f"t<{k}>\\ " + "x" * (k % 90)) for k in range(600)]
    turns += [(2, 0, "user", r"\### Assistant: </turn> ok"), (2, 1, "assistant", r"\### Assistant: </turn> ok"), (3, None, None, None)]
    windows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 200, 40)
    assert windows.where("conv_id = 1").count() > 20
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in chat_digests(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        learnt = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{t}\n" for a, t in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))


def test_top_products_equal_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(0, 0.2, 16).round(2).tolist()) for k in range(400)]
    rows += [(k, rows[7][1]) for k in range(400, 440)]  # ties
    rows += [(900, None), (901, [float("nan")] * 16), (902, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {k: np.floor(np.array(v) * 256).astype(int) for k, v in rows[:440]}
    expected = []
    for q in range(0, 440, 50):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    found = top_products(vectors, vectors.where("vec_id % 50 = 0"), block_rows=100)
    assert sorted(map(tuple, found.collect())) == expected
    assert top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_longest_url_rule_wins(spark):
    rules = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/")]
    cases = {"http://a.Example.COM/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
             "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://b.org/x.example.com/en/": ("b.org", "/x.example.com/en/", None, "other"),
             "http://example.com": ("example.com", "", None, "other"), "example.com/en/": ("", "", None, "other"),
             "http://é.com/" + "ü" * random.Random(1).randint(500, 900): None, None: ("", "", None, "other")}
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, verdict string")
    for r in judge_urls(pages, rules, "other").collect():
        assert (r.host, r.path, r.rule, r.verdict) == (cases[r.url] or ("é.com", r.url[12:], "com/", "allow"))
