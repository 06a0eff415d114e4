"""The text operators against brute-force versions, exact round trips and held-out accuracy, on small made-up texts."""

import math
import os
import random
import re
import sys
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txnrisk.llm import (byte_pair, cross_entropy, decontamination, language_id, sharding, shingle_join, spot_signatures, suffix_dedup,
                         toxicity, url_markov)

SCHEMA = "doc_id long, text string, kept string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, nulls, repeated rows, one letter repeated, odd characters."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(300)]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    passage, base = text(70), text(120)
    out = [text(rng.randint(6, 150)) for _ in range(40)] + [text(30) + " " + passage + " " + text(30) for _ in range(6)]
    for _ in range(25):
        words = base.split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = text(1)
        out.append(" ".join(words))
    out += [None, None, "", " \n", "one", "one", "A  b", "a b", "x" * 900, "x" * 900, "ab" * 300, " 　 !!'s <|endoftext|>", text(5000)]
    rows = [(i, t, "other") for i, t in enumerate(out)]
    return rows + [rows[3], rows[3], (None, base, "other"), (5, "same id, other text", None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(documents, texts, empty):
    sets = []
    for _, text, _ in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((t[0] for t, h in zip(texts, group, strict=True) if h == g and t[0] is not None), default=None) for g in group}
    want = Counter((t[0], len(s), least[g]) for t, s, g in zip(texts, sets, group, strict=True))
    assert Counter(map(tuple, shingle_join.near_duplicates(documents).collect())) == want
    assert shingle_join.near_duplicates(empty).count() == 0


def test_short_texts_link_with_longer_copies(spark):
    rows = []
    for i in range(600):
        whole, cut = ((12, 10), (19, 15), (20, 16))[i % 3]  # 8 and 6, 15 and 11, 16 and 12 shingles
        words = [f"w{i}x{k}" for k in range(whole)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:cut]))]
    got = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i if i // 2 % 3 == 1 else i - i % 2 for i, _ in rows}  # 11 of 15 are less than three quarters


def test_one_row_of_each_group_passes_the_next_stage(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(80)) for name in "abcdef"}
    rows = [(1, text["a"]), (1, text["a"]), (None, text["b"]), (None, text["b"]), (None, text["c"]), (2, text["d"]), (None, text["d"] + " more"),
            (3, text["e"]), (3, text["d"] + " end"), (None, text["f"]), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    want = Counter([(1, text["a"]), (None, text["b"]), (None, text["c"]), (2, text["d"]), (3, text["e"]), (None, text["f"]), (4, None), (4, None)])
    assert Counter(map(tuple, once.collect())) == want
    assert Counter(map(tuple, corpus_pipeline.cut_repeated_strings(spark, once, "").collect())) == want


def test_pipeline_returns_the_columns_of_its_documents(spark, tmp_path):
    """Columns named like those that the operators add come back as they were, for repeated rows and an empty table too."""
    names = ["kept", "removed", "toxic", "toxic_junk", "rejected", "_hash", "_id", "others", "a.b"]
    long = " ".join(f"w{i}" for i in range(90))
    texts = [*(f"page {i} " + " ".join(f"{i}x{k}" for k in range(60)) for i in range(12)), long, long, None, ""]
    rows = [(i, text, *[f"{name} {i}" for name in names]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[12]], "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    spark.createDataFrame([(i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for part in (docs, docs.limit(0)):
        kept = part
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, str(tmp_path))
            assert kept.dtypes == docs.dtypes
        want = Counter(r for r in rows if r[0] not in (3, 13)) if part is docs else Counter()
        assert Counter(map(tuple, kept.collect())) == want


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_runs_over_the_delivered_tables(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert out.columns == [*given.columns, "token_ids", "n_tokens"]
    assert 0 < out.count() < given.count() and out.where("n_tokens <> size(token_ids)").count() == 0


def test_repeated_strings_equal_a_count_of_all_strings(documents, texts, empty):
    data = [(t[1] or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    want = Counter()
    for (doc_id, _, _), d in zip(texts, data, strict=True):
        gone = {k for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for k in range(i, i + 200)}
        want[doc_id, bytes(b for i, b in enumerate(d) if i not in gone)] += 1
    got = suffix_dedup.remove_repeats(documents)
    assert Counter((r.doc_id, bytes(r.kept)) for r in got.collect()) == want
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_suffix_sort_finds_equal_beginnings():
    rng = np.random.default_rng(3)
    for length in (8, 16, 40):
        data = rng.integers(0, 2, 400).astype(np.uint8)
        places = rng.permutation(len(data) - length + 1)
        seen = Counter(bytes(data[p : p + length]) for p in places)
        assert suffix_dedup.repeated_suffixes(data, places, length).tolist() == [seen[bytes(data[p : p + length])] > 1 for p in places]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_byte_pairs_equal_the_tokenizer_library(documents, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = byte_pair.encode_documents(documents, path, {"ids": ("array<int>", lambda ids, _: ids), "back": ("string", lambda ids, c: c.decode(ids))}).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_shards_fit_the_limit(documents, texts, empty):
    rows = sharding.assign_shards(documents, "doc_id", F.octet_length("text"), 3000).collect()
    assert len(rows) == len(texts)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert sum(r.n_bytes for r in own) == own[0].shard_bytes and (own[0].shard_bytes <= 3000 or len(own) == 1)
        assert not any(r.shard != shard and r.shard.startswith(shard) for r in rows)
    assert sharding.assign_shards(empty, "doc_id", F.octet_length("text"), 3000).count() == 0


def test_fingerprints_and_next_document(documents, texts, empty):
    rows = spot_signatures.fingerprint_documents(documents).collect()
    order = sorted(texts, key=lambda t: (t[0] is None, -(t[0] or 0), t[1] or ""))
    want = Counter()
    for (doc_id, text, _), (_, after, _) in zip(order, order[1:] + order[:1], strict=True):
        a, b = text or "", after or ""
        want[doc_id, len(a), sha256((a[: len(a) - len(a) // 3] + b[: len(a) // 3]).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == want
    assert spot_signatures.fingerprint_documents(empty).count() == 0


def test_leaks_are_found_when_reordered(spark, empty):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, "so: " + item.upper() + " end", ""), (2, "seven eight nine ten eleven twelve. And one two three four five six", ""), (3, "one two three four five and no more", ""), (4, None, "")], SCHEMA)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted(map(tuple, decontamination.leaked_items(docs, benchmark).collect())) == [(1, 7, 1.0), (2, 7, 1.0)]
    assert decontamination.leaked_items(empty, benchmark).count() == 0


def test_leaked_rows_go_whatever_their_id(spark, tmp_path):
    item, clean = " ".join(f"q{i}" for i in range(20)), " ".join(f"c{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, clean), (1, f"so {item}"), (1, clean), (2, None)], "doc_id long, text string")
    assert Counter(map(tuple, corpus_pipeline.drop_leaked(spark, docs, str(tmp_path)).collect())) == Counter([(None, clean), (1, clean), (2, None)])


def test_classifiers_on_invented_labels(spark, empty):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang, letters = (("aa", "abcd"), ("xx", "wxyz"))[i % 2]
        words = ["".join(rng.choice(letters) for _ in range(4)) for _ in range(30)]
        rows.append((i, " ".join(words + ["qqqrude"] * (i % 5 == 0)), lang, int(i % 5 == 0), i % 3 % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    model = language_id.fit_language_model(docs.where("doc_id < 200"))
    odd = spark.createDataFrame([(1000, None), (1001, "12 ! ½ ²")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs.select("doc_id", "text").unionByName(odd), model).collect()}
    assert all(got[i] == ("aa", "xx")[i % 2] for i in range(400)) and got[1000] == got[1001] == "und"

    chain = toxicity.fit_toxicity_chain(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "toxic", "quality"))
    judged = toxicity.judge_toxicity(docs.select("doc_id", "text"), chain).collect()
    caught = {r.doc_id for r in judged if r.rejected}
    assert caught == set(range(0, 400, 5))  # half of the documents were not learned from
    nothing = toxicity.fit_toxicity_chain(empty, docs.limit(0).select("doc_id", "toxic", "quality"))
    assert not any(r.rejected for r in toxicity.judge_toxicity(docs.select("doc_id", "text"), nothing).collect())

    scores = {r.doc_id: r.score for r in cross_entropy.score_documents(docs.withColumn("wanted", F.expr("lang = 'aa'"))).collect()}
    assert min(scores[i] for i in range(0, 400, 2)) > max(scores[i] for i in range(1, 400, 2))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_encoder_remembers_little():
    coder = byte_pair.BytePairCoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for start in range(0, 300_000, 10_000):
        coder.encode_all([" ".join(f"{i * 7919:x}" for i in range(start, start + 10_000))])
    assert sum(sys.getsizeof(fragment) + sys.getsizeof(ids) for fragment, ids in coder.memory.items()) < 15 << 20


def test_url_rules_and_model(spark):
    urls = [f"http://{'casino' if i % 4 == 0 else 'news'}-{i % 7}.site.com/{i}" for i in range(200)]
    odd = ["HTTP://A.NET/x?q", "http://b.example.net/en/1", "no scheme", None, "http://net", "http://x.org/fr/#a"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    got = {r.page_id: r for r in url_markov.judge_urls(pages, url_markov.fit_url_filter(pages)).collect()}
    assert all((got[i].verdict == "block") == (i % 4 == 0) for i in range(200))
    assert [(got[200 + i].host, got[200 + i].path, got[200 + i].rule) for i in range(6)] == [
        ("a.net", "/x", "net/"), ("b.example.net", "/en/1", "example.net/en/"), ("", "", None), ("", "", None), ("net", "", None), ("x.org", "/fr/", "org/fr/")]


def test_url_filter_learns_from_every_url(spark):
    urls = [f"http://{'casino.' if i % 3 == 0 else ''}a{i % 11}.com/{i}" for i in range(45_000)]
    rows = spark.createDataFrame([(u,) for u in [*urls, None]], "url string").repartition(7)
    model = url_markov.fit_url_filter(rows)
    for own, bad in zip(model.models, (True, False), strict=True):
        used = [u for u in urls if ("casino" in u) == bad]
        whole = Counter(u[max(0, i - 6) : i + 1] for u in used for i in range(len(u)))
        assert own.counts[own.strings >> np.uint64(56) == 0].sum() == sum(map(len, used))
        assert sorted(own.counts[own.strings >> np.uint64(56) == 6]) == sorted(whole.values())
    # With room for few strings, those after rare contexts aren't held in memory and the others keep their counts.
    small = url_markov.fit_url_filter(rows, max_strings=500)
    for own, every in zip(small.models, model.models, strict=True):
        assert 0 < len(own.strings) <= 500
        assert (every.counts[np.searchsorted(every.strings, own.strings)] == own.counts).all()


def test_url_filter_knows_rare_strings_too(spark):
    urls = [f"http://{'casino.' if i % 3 == 0 else ''}a{i % 11}.com/{i * i}" for i in range(3000)]
    pages = spark.createDataFrame([*enumerate(urls), (3000, None), (3001, "")], "page_id long, url string").repartition(5)
    new = spark.createDataFrame([(0, "http://a3.com/123456"), (1, "ftp://unseen/\u00e9")], "page_id long, url string")
    whole, small = url_markov.fit_url_filter(pages), url_markov.fit_url_filter(pages, max_strings=500)
    assert len(small.models[0].strings) <= 500 < len(whole.models[0].strings)
    assert small.threshold == pytest.approx(whole.threshold, abs=1e-9)
    for rows in (pages, new):
        scores = [{r.page_id: r.url_score for r in url_markov.judge_urls(rows, model).collect()} for model in (whole, small)]
        assert scores[0] == pytest.approx(scores[1], abs=1e-9) and len(scores[0]) == rows.count()


def test_url_threshold_separates_best(spark):
    rng = random.Random(3)
    urls = ["".join(rng.choice("abcd" if i % 2 else "cdef") for _ in range(6)) for i in range(300)]
    rows = spark.createDataFrame([(u, 2 * (i % 2) + i // 2 % 2) for i, u in enumerate(urls)], "url string, part long")
    strings, counts = url_markov.count_strings(rows, 1 << 20)
    filters = [url_markov.UrlFilter((url_markov.MarkovModel(strings, counts[:, 3 - half]), url_markov.MarkovModel(strings, counts[:, 1 - half]))) for half in (0, 1)]
    scores = np.array([filters[i // 2 % 2].score(pa.array([u]))[0] for i, u in enumerate(urls)])
    bad = np.arange(300) % 2 == 1

    def right(threshold):
        return (scores[~bad] <= threshold).mean() + (scores[bad] > threshold).mean()

    assert right(url_markov.best_threshold(rows, filters)) == pytest.approx(max(map(right, scores)))


@pytest.mark.parametrize(("frequent", "numbered"), [(8, 65534), (1024, 65534), (8, 20), (1024, 3)])
def test_cross_entropy_equals_plain_counts(spark, texts, frequent, numbered):
    rows = [(i, t[1], None if i % 7 == 0 else i % 3 == 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean").repartition(5)
    split = {i: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t, _ in rows}
    marked = {i: bool(w) for i, _, w in rows}
    models = []
    for used in ([i for i in split if marked[i]], list(split)):
        single = Counter(w for i in used for w in split[i])
        single[None] = sum(bool(split[i]) for i in used)
        models.append((single, Counter(p for i in used for p in zip([None, *split[i]], split[i]))))
    size = len({w for s in split.values() for w in s}) + 2
    got = {r.doc_id: r for r in cross_entropy.score_documents(docs, frequent, numbered).collect()}
    assert set(got) == set(split)
    for i, own in split.items():
        total, pairs = 0.0, Counter(zip([None, *own], own))
        for (before, word), n in pairs.items():
            for sign, (single, double), out in ((1, models[0], n * marked[i]), (-1, models[1], n)):
                prior = (single[word] + 1) / (sum(single.values()) - single[None] + size)
                total += sign * n * math.log((double[before, word] - out + 4 * prior) / (single[before] - out + 4))
        assert got[i].n_tokens == len(own)
        assert got[i].score == pytest.approx(total / max(1, len(own)), abs=1e-9)
    assert cross_entropy.score_documents(docs.limit(0)).count() == 0
