import math
import random
from collections import Counter

from txnrisk.operators import features
from txnrisk.operators.ranking import cumulative_sums


def test_cumulative_sums_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, float(v), rng.randint(0, 5)) for g in ("a", "b", "c") for v in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r["g"], r["v"]): r["cum_w"] for r in cumulative_sums(df, "g", "v", ["w"], num_partitions=7).collect()}
    for g, v, _ in rows:
        assert got[(g, v)] == sum(w for g2, v2, w in rows if g2 == g and v2 <= v)
    down = {(r["g"], r["v"]): r["cum_w"]
            for r in cumulative_sums(df, "g", "v", ["w"], num_partitions=5, descending=True).collect()}
    for g, v, _ in rows[:50]:
        assert down[(g, v)] == sum(w for g2, v2, w in rows if g2 == g and v2 >= v)


def test_exact_median_is_lower_middle_and_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, 5), (2.0, 5), (3.0, None), (4.0, None), (None, None), (float("nan"), None)],
                               "x double, y long")
    med = {r["column"]: (r["n_used"], r["median"]) for r in features.exact_medians(df, ["x", "y"]).collect()}
    assert med == {"x": (4, 2.0), "y": (2, 5.0)}


def test_exact_median_on_many_values(spark):
    rng = random.Random(3)
    vals = [rng.randint(0, 50) for _ in range(2001)]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    r = features.exact_medians(df, ["x"]).collect()[0]
    assert r["median"] == sorted(vals)[math.ceil(len(vals) / 2) - 1]


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_exact_medians_of_many_columns_equal_plain_sorts(spark):
    rng = random.Random(9)
    draw = [lambda: rng.gauss(0, 1e6), lambda: rng.choice([0.0, -0.0, 1.0]), lambda: rng.choice([float("-inf"), 2.0, float("inf")]),
            lambda: rng.choice([None, float("nan"), rng.random()]), lambda: float("-inf"), lambda: None]
    rows = [tuple(d() for d in draw) for _ in range(6001)]
    columns = [f"x{i}" for i in range(len(draw))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    got = {r["column"]: (r["n_used"], r["median"]) for r in features.exact_medians(df, columns).collect()}
    want = {}
    for i, c in enumerate(columns):
        values = sorted(r[i] for r in rows if r[i] is not None and r[i] == r[i])
        if values:
            want[c] = (len(values), values[math.ceil(len(values) / 2) - 1])
    assert got == want and "x5" not in got


def test_median_outside_its_bracket_is_not_taken(spark):
    df = spark.createDataFrame([(float(v),) for v in range(9)], "x double")
    for bracket, want in {(5.0, 7.0): {}, (0.0, 2.0): {}, (4.0, 4.0): {"x": (9, 4.0)}, (3.0, 9.0): {"x": (9, 4.0)}}.items():
        assert features._ranked_medians(df, ["x"], {"x": bracket}) == want


def test_category_indexes_equal_a_plain_ranking(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "A", " a", "", None, "é", "\U0001f600", "￮", str(rng.randrange(300))]), str(i % 3)) for i in range(3000)]
    got = features.category_indexes(spark.createDataFrame(rows, "v string, w string").repartition(6), ["v", "w"]).collect()
    for place, column in enumerate(("v", "w")):
        counts = Counter(r[place] for r in rows if r[place] is not None)
        want = sorted(counts, key=lambda value: (-counts[value], value))
        own = sorted((r for r in got if r["column"] == column), key=lambda r: r["idx"])
        assert [(r["value"], r["n"], r["idx"], r["width"]) for r in own] == [(v, counts[v], i, len(want)) for i, v in enumerate(want)]
