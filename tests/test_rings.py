"""Groups of linked members and fraud rings against a plain union-find."""

import random
from collections import defaultdict

import duckdb
import pytest

from txnrisk.operators.components import linked_groups
from txnrisk.plans.rings import link_fraud_rings


def _groups(uses):
    """The smallest connected member of each member in (member, shared values) pairs."""
    parent = {member: member for member, _ in uses}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holder = {}
    for member, shared in uses:
        if all(v is not None and v == v for v in shared):
            low, high = sorted((top(member), top(holder.setdefault(shared, member))))
            parent[high] = low
    return {member: top(member) for member in parent}


def test_groups_equal_union_find_also_for_chains_and_one_shared_value(spark):
    rng = random.Random(3)
    # Made-up uses: a long chain, one device shared by many cards, random pairs, and missing values.
    uses = [(i + d, (f"chain{i}", 1.0)) for i in range(60) for d in (0, 1)] + [(1000 + i, ("busy", -0.0 if i % 2 else 0.0)) for i in range(300)]
    uses += [(rng.randrange(2000, 2300), (f"d{rng.randrange(250)}", float(rng.randrange(2)))) for _ in range(300)]
    uses += [(i, (None, 1.0)) for i in range(5000, 5010)] + [(i, ("busy", float("nan"))) for i in range(5000, 5010)]
    df = spark.createDataFrame([(m, *shared) for m, shared in uses], "card long, device string, addr double")
    got = {r.card: r.group for r in linked_groups(df, "card", ["device", "addr"]).collect()}
    want = _groups(uses)
    assert {m: got.get(m, m) for m in want} == want and set(got) <= set(want)
    assert linked_groups(df.limit(0), "card", ["device", "addr"]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rings_of_delivered_tables(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    uses, counts = [], defaultdict(lambda: [0, 0, 0])
    for which, label in (("train", "isFraud"), ("test", "NULL")):
        for row in duckdb.sql(f"""SELECT card1, DeviceInfo, id_30, id_31, id_33, addr1 FROM '{folder}/txn_{which}.parquet' t
                                  LEFT JOIN '{folder}/id_{which}.parquet' i ON t.TransactionID = i.TransactionID""").fetchall():
            uses.append((row[0], row[1:]))
        for card, fraud in duckdb.sql(f"SELECT card1, {label} FROM (SELECT DISTINCT TransactionID, card1, {label} FROM '{folder}/txn_{which}.parquet')").fetchall():
            for place, one in enumerate((which == "train", fraud == 1, which == "test")):
                counts[card][place] += one
    ring = _groups(uses)
    cards = defaultdict(list)
    for card, own in ring.items():
        cards[own].append(card)
    want = {(card, own, len(cards[own]), *(sum(counts[c][place] for c in cards[own]) for place in range(3))) for card, own in ring.items()}
    rows = [tuple(r) for r in link_fraud_rings(spark, folder).collect()]
    assert len(rows) == len(want) and set(rows) == want
