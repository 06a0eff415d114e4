"""Recent activity and distribution distances against brute-force versions, on made-up rows."""

import random

import numpy as np
import pytest

from txnrisk.operators.drift import distribution_distances
from txnrisk.operators.history import recent_activity


def test_recent_activity_equals_a_scan_also_for_one_busy_card(spark):
    rng = random.Random(1)
    rows = [(7 if rng.random() < 0.5 else rng.randrange(20), rng.randrange(-500, 3000), rng.choice([1.5, 2.25, 0.0])) for _ in range(1500)]
    got = recent_activity(spark.createDataFrame(rows, "card long, t long, amount double"), "card", "t", "amount", 100)
    found = {(r.card, r.t): (r.n_recent, r.amount_recent, r.since_last) for r in got.collect()}
    want = {}
    for card, t, _ in rows:
        earlier = [(s, a) for c, s, a in rows if c == card and s < t]
        recent = [a for s, a in earlier if s >= t - 100]
        want[card, t] = len(recent), sum(recent), t - max(s for s, _ in earlier) if earlier else None
    assert found == want
    assert got.limit(0).count() == recent_activity(spark.createDataFrame([], "card long, t long, amount double"), "card", "t", "amount", 100).count() == 0


def test_distances_equal_plain_distributions(spark):
    rng = random.Random(2)
    schema = "x double, y long, word string, gone double"
    sides = [[(rng.choice([None, float("nan"), rng.random() + shift, 1.0, float("inf")]), rng.randrange(5) + shift, rng.choice(["a", "A", "a ", None, str(shift)]), None)
              for _ in range(300 + shift)] for shift in (0, 1)]
    frames = [spark.createDataFrame(rows, schema).repartition(3) for rows in sides]
    got = {r.column: r for r in distribution_distances(*frames, ["x", "y", "gone"], ["word"]).collect()}
    for place, name in enumerate(["x", "y", "word"]):
        values = [[r[place] for r in rows if r[place] is not None and r[place] == r[place]] for rows in sides]
        shares = (lambda v, x: np.mean([w <= x for w in v])) if name != "word" else (lambda v, x: np.mean([w == x for w in v]))
        apart = [abs(shares(values[0], x) - shares(values[1], x)) for x in {*values[0], *values[1]}]
        assert got[name].distance == pytest.approx(max(apart) if name != "word" else sum(apart) / 2)
        assert got[name].null_share_first == pytest.approx(1 - len(values[0]) / 300)
        assert got[name].null_share_second == pytest.approx(1 - len(values[1]) / 301)
    assert got["gone"].distance is None and got["gone"].null_share_first == 1.0
    back = {r.column: r.distance for r in distribution_distances(*frames[::-1], ["x", "y", "gone"], ["word"]).collect()}
    assert back == {c: r.distance for c, r in got.items()}
    same = distribution_distances(frames[0], frames[0], ["y"], ["word"]).collect()
    assert [r.distance for r in same] == [0.0, 0.0]
    empty = distribution_distances(frames[0], frames[1].limit(0), ["y"], []).first()
    assert (empty.distance, empty.null_share_second) == (None, None)
    low, high = (spark.createDataFrame([(float(v),) for v in vs], "x double") for vs in ([1, 2], [3, 4, 5]))
    assert distribution_distances(low, high, ["x"], []).first().distance == 1.0
