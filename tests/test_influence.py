"""Influence scores against the solution of the linear equations."""

import random

import numpy as np
import pytest

from plover.functions import text as T
from plover.operators import influence
from plover.plans import tweets
from plover.tables import stored


def plain_scores(pairs):
    users = sorted({u for pair in pairs for u in pair})
    at = {u: i for i, u in enumerate(users)}
    n = len(users)
    follow = np.zeros((n, n))
    for a in users:
        mentioned = [b for x, b in pairs if x == a]
        for b in mentioned or users:
            follow[at[b], at[a]] = 1 / len(mentioned or users)
    scores = np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))
    return {u: (sum(b == u for _, b in pairs), scores[at[u]]) for u in users}


def check(df, pairs):
    got = {r.user_name: (r.mentioned_by, r.score) for r in df.collect()}
    expected = plain_scores(pairs)
    assert set(got) == set(expected)
    for user, (mentioned_by, score) in expected.items():
        assert got[user][0] == mentioned_by and got[user][1] == pytest.approx(score, rel=1e-4)


def test_circles_chains_and_ends(spark):
    # Names are made up for the test.
    texts = [("Ann", "@bob @BOB hi @ann"), ("bob", "@Ann"), ("bob", "@cy"), ("cy", "@dee"), ("dee", "@eve and @cy"), ("fay", "@bob"), ("ANN", "@bob"),
             (None, "@bob"), ("", "@bob"), ("gus", None), ("hal", "no one"), ("ida", "@Ida")]
    pairs = influence.mention_pairs(spark.createDataFrame(texts, "profile_name string, text string"))
    rows = {tuple(r) for r in pairs.collect()}
    assert rows == {("ann", "bob"), ("bob", "ann"), ("bob", "cy"), ("cy", "dee"), ("dee", "eve"), ("dee", "cy"), ("fay", "bob")}
    check(influence.influence(pairs), rows)


def test_mentions_of_the_tweet_file(spark, sf001):
    records = spark.read.parquet(f"{sf001}/tweet_records.parquet").select("profile_name", T.mentions("text").alias("m")).collect()
    lower = lambda name: "".join(c.lower() if "A" <= c <= "Z" else c for c in name)
    pairs = {(lower(r.profile_name), lower(m)) for r in records if r.profile_name for m in r.m}
    check(tweets.mention_influence(spark, sf001), {(a, b) for a, b in pairs if a != b})


def test_no_mentions(spark):
    assert influence.influence(spark.createDataFrame([], "author string, mentioned string")).count() == 0


def test_well_mixed_mentions_take_few_passes(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(influence, "stored", lambda df: kept.append(df) or stored(df))
    # Pairs are made up for the test: a network in which everyone is soon reached from everywhere, with a chain leading in and one out.
    draw = random.Random(1)
    pairs = {(f"u{i}", f"u{k}") for i in range(40) for k in draw.sample(range(40), 12) if i != k}
    pairs |= {("in", "in2"), ("in2", "u1"), ("u3", "out"), ("out", "out2")}
    check(influence.influence(spark.createDataFrame(sorted(pairs), "author string, mentioned string")), pairs)
    assert len(kept) < 20
