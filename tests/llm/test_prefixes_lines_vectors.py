"""The prefix trie, the line index and whitening against brute-force versions, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import line_index, prefix_trie, whitening


def plain_trie(turns):
    """The rows of the trie, counted prefix by prefix."""
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv_id, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    rows = []
    for prefix in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        leaves = sum(below[c][0] for c in children[prefix]) or 1
        below[prefix] = leaves, (len(members[prefix]) - 1) * words + sum(below[c][1] for c in children[prefix])
        ends = ",".join(map(str, sorted(c for c in members[prefix] if len(turns[c]) == len(prefix))))
        rows.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]),
                     len(children[prefix]), *below[prefix], sha256(ends.encode()).hexdigest()))
    return Counter(rows)


@pytest.mark.parametrize("run_turns", [1, 40, 1 << 17])
def test_trie_equals_a_count_of_all_prefixes(spark, monkeypatch, run_turns):
    monkeypatch.setattr(prefix_trie, "RUN_TURNS", run_turns)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(3)
    rows = []  # invented chat turns: many equal conversations, shared beginnings, one long one, nulls, repeated turn numbers
    for conv_id in rng.sample(range(-50, 1000), 150):
        size = 300 if conv_id == 7 else rng.choice([1, 2, 2, 3, 5])
        same = rng.random() < 0.4
        rows += [(conv_id, turn or None, rng.choice(["user", None]) if not same else "user", rng.choice(["a b", "c", None, ""]) if not same else f"hi {turn}", "x")
                 for turn in range(size)]
    rows += [rows[0], rows[5], (None, 1, "user", "no conversation", "x")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(6)
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    want = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()} | {5000: [], -99: []}
    silent = spark.createDataFrame([(5000,), (-99,)], "conv_id long").withColumn("turns", F.lit(None))
    sequences = prefix_trie.turn_sequences(talks)
    try:
        got = prefix_trie.prefix_trie(sequences.unionByName(silent.withColumn("turns", F.col("turns").cast(sequences.schema["turns"].dataType))))
        assert Counter(map(tuple, got.collect())) == plain_trie(want)
        assert prefix_trie.prefix_trie(sequences.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_extents_equal_a_scan():
    rng = np.random.default_rng(4)
    shared = rng.integers(0, 4, 100)
    shared[0] = -1
    rows, depths = np.divmod(np.arange(500), 5)
    depths = np.minimum(depths, shared[rows].clip(0) + 1)
    table = prefix_trie.RangeMinimum(shared)
    starts, ends = prefix_trie.member_starts(table, rows, depths), prefix_trie.member_ends(table, rows, depths)
    for row, depth, start, end in zip(rows, depths, starts, ends, strict=True):
        assert start == max(i for i in range(row + 1) if shared[i] < depth)
        assert end == min((i for i in range(row + 1, 100) if shared[i] < depth), default=100)


def plain_lines(documents, counted, limit):
    """Texts without the lines that ``limit`` of the counted documents hold."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\v\f"))
    seen = Counter(k for _, text, *_ in counted for k in {key(line) for line in (text or "").split("\n")})
    out = Counter()
    for doc_id, text, *_ in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or seen[key(line)] < limit]
        out[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


@pytest.mark.parametrize("common", [1, 10_000])
def test_lines_go_and_come_back(spark, monkeypatch, common):
    monkeypatch.setattr(line_index, "COMMON", common)
    rng = random.Random(6)
    lines = [f"Line {i}" for i in range(120)] + ["", " ", "É", "é", "　wide", "\r", "same\x0b"]
    rows = [(i, "\n".join(rng.choice([*lines, *lines[:3] * 9, f"own {i}"]).swapcase() + rng.choice(["", " "]) for _ in range(rng.randint(1, 30))), 0) for i in range(200)]
    rows += [(900, None, 1), (901, "", 1), rows[0], rows[0], (None, "line 1\nnew", 2), (None, None, 2), (3, "line 2\nsame id", 2), (902, "line 5\n" * 5000, 3)]
    make = lambda part: spark.createDataFrame(part, "doc_id long, text string, n_lines int").repartition(3)
    index = line_index.add_documents(make(rows[:120]), limit=9)
    assert Counter(map(tuple, line_index.drop_shared_lines(make(rows), index).collect())) == plain_lines(rows, rows[:120], 9)
    more = line_index.add_documents(make(rows[120:]), index)
    assert Counter(map(tuple, line_index.drop_shared_lines(make(rows), more).collect())) == plain_lines(rows, rows, 9)
    less = line_index.remove_documents(make(rows[:120]), more)
    assert Counter(map(tuple, line_index.drop_shared_lines(make(rows), less).collect())) == plain_lines(rows, rows[120:], 9)
    none = line_index.remove_documents(make(rows[120:]), less)
    assert none.counts(spark).where("n <> 0").count() == 0
    assert line_index.drop_shared_lines(make(rows[:0]), line_index.add_documents(make(rows[:0]))).count() == 0


def test_cuckoo_filter_never_misses_a_key():
    a, b = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (2, 3000))
    held = line_index.CuckooFilter.sized(2000)
    held.insert(a[:2000], b[:2000])
    assert not held.full and held.holds(a[:2000], b[:2000]).all() and held.holds(a[2000:], b[2000:]).sum() < 5
    held.delete(a[:1000], b[:1000])
    assert held.holds(a[1000:2000], b[1000:2000]).all() and held.holds(a[:1000], b[:1000]).sum() < 5
    small = line_index.CuckooFilter.sized(2)
    small.insert(a, b)
    assert small.full and small.holds(a, b).all()


@pytest.mark.parametrize("size", [3, 70])
def test_whitening_equals_a_full_decomposition(spark, size):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((300, size)) * np.linspace(2, 1, size) * 3
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [None] * size, 1), (902, [float("nan")] * size, 1), (903, [float("inf")] + [0.0] * (size - 1), 1), (904, [], 1), (905, [1.0], 1)]
    table = spark.createDataFrame([*rows, *odd, *[rows[0]] * 200, (None, rows[1][1], 1)], "vec_id long, embedding array<double>, n int").repartition(4)
    vectors = whitening.whole_steps(table)
    got = whitening.whiten(vectors, whitening.fit_whitening(vectors)).toPandas()
    whole = np.floor(256 * x)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    parts = min(4, size)
    values, axes = values[::-1][:parts], axes[:, ::-1][:, :parts]
    want = (whole - whole.mean(0)) @ axes / np.sqrt(values)
    assert len(got) == parts * 501 and set(got.n) == {300} and got.identity_error.max() < 1e-9
    for part in range(parts):
        own = got[got.component == part + 1].drop_duplicates("vec_id").dropna().set_index("vec_id").sort_index()
        sign = np.sign(own.whitened[0] * want[0, part])
        assert np.allclose(own.whitened, sign * want[:, part], atol=1e-9)
        assert own.deviation.tolist() == [int(d) for d in ((300 * whole - whole.sum(0)) ** 2).sum(1)]
        assert np.allclose(own.explained, values[part] / np.cov(whole.T, bias=True).trace())


def test_whitening_without_variance_or_vectors(spark):
    for rows in ([], [(1, None)], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]):
        vectors = whitening.whole_steps(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        assert whitening.whiten(vectors, whitening.fit_whitening(vectors)).count() == 0
    line = whitening.whole_steps(spark.createDataFrame([(i, [float(i), 2.0 * i, 1e30 * (i == 3)]) for i in range(9)], "vec_id long, embedding array<double>"))
    assert {r.component for r in whitening.whiten(line, whitening.fit_whitening(line)).collect()} == {1}
