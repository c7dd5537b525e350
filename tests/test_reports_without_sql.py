"""Reports whose result is approximate, iterative or learned, checked against brute force."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from feedlane.plans import feed
from feedlane.plans.common import decoded_feed
from tests import brute


@pytest.fixture(scope="module")
def rows(spark, smallest):
    return decoded_feed(spark, smallest).collect()


def test_distinct_users_within_five_percent(spark, smallest, rows):
    exact = defaultdict(set)
    for r in brute.posts(rows):
        if r.user_id is not None:
            exact[r.received_at.date()].add(r.user_id)
    got = {r.day: r.users for r in feed.distinct_users_approx(spark, smallest).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        assert abs(got[day] - len(users)) <= 0.05 * len(users)


def test_follower_quantiles_rank_bound(spark, smallest):
    profiles = feed.latest_user_profile(spark, smallest).collect()
    values = sorted(r.followers for r in profiles if r.followers is not None)
    n = len(values)
    for r in feed.follower_quantiles_approx(spark, smallest).collect():
        below = sum(1 for v in values if v < r.followers)
        at_most = sum(1 for v in values if v <= r.followers)
        assert below <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n


def test_top_hashtags_bounds(spark, smallest, rows):
    counts = Counter()
    for r in brute.posts(rows):
        counts.update({t for t in brute.tokens(r.text) if t.startswith("#")})
    n = sum(counts.values())
    got = {r.hashtag: r.messages for r in feed.top_hashtags_approx(spark, smallest).collect()}
    for h, c in counts.items():
        if c > 0.01 * n:
            assert h in got
        if c < 0.005 * n:
            assert h not in got
    for h, est in got.items():
        assert abs(est - counts[h]) <= 0.001 * n


def test_mention_components_match_union_find(spark, smallest, rows):
    want = brute.components(brute.mention_edges(rows))
    got = {r.user_id: r.component for r in feed.mention_graph_components(spark, smallest).collect()}
    assert got == want


def test_mention_rank_matches_power_iteration(spark, smallest, rows):
    want = brute.pagerank(brute.mention_edges(rows))
    got = {r.user_id: r.rank for r in feed.mention_rank(spark, smallest).collect()}
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-9


def _norm(text):
    import regex
    t = text.lower()
    t = regex.sub(r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "", t)
    return regex.sub(r"[ \t\n\x0B\f\r]+", " ", t)


def test_near_duplicates_against_all_pairs(spark, smallest, rows):
    first = {}
    for r in brute.posts(rows):
        if r.text is None:
            continue
        key = (r.received_at, r.msg_id)
        if r.id not in first or key < first[r.id][0]:
            first[r.id] = (key, r.text)
    texts = sorted({_norm(t) for _, t in first.values()})
    texts = [t for t in texts if len(t.split(" ")) >= 5]
    words = {t: set(t.split(" ")) for t in texts}
    true_pairs = {}
    for i, a in enumerate(texts):
        for b in texts[i + 1:]:
            inter = len(words[a] & words[b])
            union = len(words[a] | words[b])
            if inter * 5 >= union * 4:
                true_pairs[(a, b)] = inter / union
    got = {(r.text_a, r.text_b): r.similarity for r in feed.near_duplicate_texts(spark, smallest).collect()}
    for pair, sim in got.items():
        assert pair in true_pairs and abs(sim - true_pairs[pair]) < 1e-12
    assert len(got) >= 0.9 * len(true_pairs)


def test_language_guesses(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    from feedlane.operators.language import labelled_posts
    posts = labelled_posts(decoded_feed(spark, root))
    truth = {r.id: r.lang for r in posts.collect()}
    labels = {lang for i, lang in truth.items() if i % 10 != 0}
    guesses = {r.id: r.guess for r in feed.language_guess_model(spark, root).collect()}
    assert set(guesses) == {i for i in truth if i % 10 == 0}
    assert set(guesses.values()) <= labels
    right = sum(1 for i, g in guesses.items() if truth[i] == g)
    assert right >= 0.9 * len(guesses)
