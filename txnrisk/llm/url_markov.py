"""URL filter by two character models, one of accepted and one of rejected URLs.

Both are variable-order Markov models: each order's estimate is smoothed with
that of the next shorter context, as far as the context was seen.  A URL's
score is the difference of its log-likelihoods for each character, and the
threshold is the one that separates the labelled URLs best.

The strings after frequent contexts are held in memory.  If there are too many
others, those stay in a table, and a join brings each URL the ones it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.text_bytes import member_of, slices
from txnrisk.operators.ranking import cumulative_sums

ORDER = 6
# URLs are counted in four parts: two halves of the accepted ones, then two of the rejected ones.
PARTS = 4
BAD, GOOD = (2, 3), (0, 1)
COUNT_BYTES = 1 << 20
# Strings that the models may hold in memory, with 16 bytes each and for each of the two.
MAX_STRINGS = 1 << 20
DOMAIN_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
# Words in host names that mark a URL as unwanted for training the filter.
UNWANTED_WORDS = ("casino", "pills", "bets", "spam", "ads", "viagra", "porn", "xxx", "loans", "lottery")


def contexts(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """For each byte a number that stands for it and the ``order`` bytes before it in its URL, 0 past the start."""
    code = data.astype(np.uint64) + np.uint64(order << 56)
    position = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, order + 1):
        earlier = np.zeros(len(data), np.uint64)
        earlier[back:] = data[: len(data) - back]
        earlier[position < back] = 0
        code += earlier << np.uint64(8 * back)
    return code


class MarkovModel:
    """Byte strings of up to ORDER + 1 bytes with their counts, and interpolated estimates from them.

    ``strings`` are sorted numbers as ``contexts`` gives them.
    """

    def __init__(self, strings: np.ndarray, counts: np.ndarray) -> None:
        self.strings, self.counts = strings[counts > 0], counts[counts > 0]
        self.before, first = np.unique(self.strings >> np.uint64(8), return_index=True)
        self.seen = np.add.reduceat(self.counts, first) if len(first) else self.counts
        self.kinds = np.diff([*first, len(self.strings)])

    def refined(self, code: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Each string's probability, given that after the next shorter context; the latter where the context was never seen."""
        if not len(self.strings):
            return chance
        at = np.minimum(np.searchsorted(self.strings, code), len(self.strings) - 1)
        own = np.where(self.strings[at] == code, self.counts[at], 0)
        past = code >> np.uint64(8)
        at = np.minimum(np.searchsorted(self.before, past), len(self.before) - 1)
        known = self.before[at] == past
        return np.where(known, (own + self.kinds[at] * chance) / (self.seen[at] + self.kinds[at]), chance)

    def log_likelihood(self, data: np.ndarray, offsets: np.ndarray, rest: MarkovModel | None = None) -> np.ndarray:
        """Natural log of each byte's probability after the bytes before it.  ``rest`` holds strings after other contexts."""
        chance = np.full(len(data), 1 / 256)
        for order in range(ORDER + 1):
            code = contexts(data, offsets, order)
            chance = self.refined(code, chance)
            if rest:
                chance = rest.refined(code, chance)
        return np.log(chance)


@dataclass
class UrlFilter:
    """Scores URLs; above ``threshold`` they look more like the rejected ones.

    ``models`` are those of the rejected and of the accepted URLs, None if there are no URLs of either kind.
    ``parts`` are the parts of the URLs that each was learned from.  ``rest`` is the table of ``rare_strings``,
    None if the models hold all strings.
    """

    models: tuple[MarkovModel, MarkovModel] | None
    threshold: float = 0.0
    parts: tuple[tuple[int, ...], tuple[int, ...]] = (BAD, GOOD)
    rest: DataFrame | None = None

    def score(self, urls: pa.Array, needed: pa.Array | None = None) -> np.ndarray:
        """Log-likelihood difference for each character: over 0 where the rejected URLs' model fits better.

        ``needed`` has for each URL what ``with_rare_strings`` found.
        """
        if not self.models:
            return np.zeros(len(urls))
        rest: list[MarkovModel | None] = [None, None]
        if needed is not None and needed.null_count < len(needed):
            found = needed.flatten()
            strings, first = np.unique(found.field(0).to_numpy().view(np.uint64), return_index=True)
            rest = [MarkovModel(strings, sum(found.field(1 + part).to_numpy()[first] for part in own)) for own in self.parts]
        out = []
        for _, data, offsets in slices(urls):
            bad, good = (model.log_likelihood(data, offsets, more) for model, more in zip(self.models, rest, strict=True))
            apart = bad - good
            sums = np.concatenate([[0.0], np.cumsum(apart)])[offsets]
            out.append(np.diff(sums) / np.maximum(np.diff(offsets), 1))
        return np.concatenate(out) if out else np.zeros(0)


COUNTS = [f"n{i}" for i in range(PARTS)]


def string_counts(urls: DataFrame, held: np.ndarray) -> DataFrame:
    """(string, n0 to n3): how often each string of up to ORDER + 1 bytes occurs in each part, without those after ``held`` contexts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(1).to_numpy()
            for first, data, offsets in slices(batch.column(0), COUNT_BYTES):
                part = np.repeat(parts[first : first + len(offsets) - 1], np.diff(offsets))
                for order in range(ORDER + 1):
                    code = contexts(data, offsets, order)
                    free = ~member_of(code >> np.uint64(8), held)
                    names, at = np.unique(code[free], return_inverse=True)
                    counts = np.bincount(at * PARTS + part[free], minlength=PARTS * len(names)).reshape(-1, PARTS)
                    yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *map(pa.array, counts.T.copy())], names=["string", *COUNTS])

    schema = f"string long, {', '.join(f'{n} long' for n in COUNTS)}"
    return urls.select("url", "part").mapInArrow(run, schema).groupBy("string").agg(*[F.sum(n).alias(n) for n in COUNTS])


def count_strings(urls: DataFrame, max_strings: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted strings of up to ORDER + 1 bytes, and how often each occurs in the URLs of each part 0 to 3.

    All URLs are counted.  If there are more than ``max_strings`` strings, those
    after the rarest contexts are left to ``rare_strings``.
    """
    counted = string_counts(urls, np.zeros(0, np.uint64))
    # At most 256 strings share a context.  Levels are powers of two.
    seen = F.sum(sum(F.col(n) for n in COUNTS)).over(Window.partitionBy(F.shiftrightunsigned("string", 8)))
    levelled = counted.withColumn("level", F.length(F.bin(seen))).checkpoint()
    sizes = {r["level"]: r["count"] for r in levelled.groupBy("level").count().collect()}
    least = next((level for level in sorted(sizes) if sum(n for other, n in sizes.items() if other >= level) <= max_strings), max(sizes, default=0))
    found = levelled.where(F.col("level") >= least).drop("level").toArrow()
    strings = found["string"].to_numpy().view(np.uint64)
    by = np.argsort(strings)
    return strings[by], np.column_stack([found[n].to_numpy() for n in COUNTS])[by]


def rare_strings(urls: DataFrame, held: np.ndarray) -> DataFrame:
    """(context, strings): for each context that isn't ``held``, the strings after it with their counts."""
    counted = string_counts(urls, held).withColumn("context", F.shiftrightunsigned("string", 8))
    return counted.groupBy("context").agg(F.collect_list(F.struct("string", *COUNTS)).alias("strings")).checkpoint()


def with_rare_strings(urls: DataFrame, held: np.ndarray, rest: DataFrame | None) -> DataFrame:
    """Adds ``needed``: the strings after those contexts in the URL that are in ``rest`` and not ``held``; null if there are none."""
    if rest is None:
        return urls.withColumn("needed", F.lit(None).cast(f"array<struct<string: bigint, {', '.join(f'{n}: bigint' for n in COUNTS)}>>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, data, offsets in slices(batch.column(1)):
                row = np.repeat(rows[first : first + len(offsets) - 1], np.diff(offsets))
                for order in range(ORDER + 1):
                    past = contexts(data, offsets, order) >> np.uint64(8)
                    free = ~member_of(past, held)
                    yield pa.RecordBatch.from_arrays([pa.array(row[free]), pa.array(past[free].view(np.int64))], names=["row", "context"])

    # Stored, so that the numbers are the same on both sides of the join.
    rows = urls.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = (rows.select("row", "url").mapInArrow(run, "row long, context long").join(rest, "context")
             .groupBy("row").agg(F.flatten(F.collect_list("strings")).alias("needed")))
    return rows.join(found, "row", "left").drop("row")


def best_threshold(urls: DataFrame, filters: list[UrlFilter]) -> float:
    """The score that separates all accepted from all rejected URLs best; ``filters`` has one filter for each half, learned from the other.

    ``urls`` may have the column ``needed`` of ``with_rare_strings``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(1).to_numpy()
            for half, model in enumerate(filters):
                own = parts % 2 == half
                scores = model.score(*[column.filter(pa.array(own)) for column in (batch.column(0), *batch.columns[2:])])
                yield pa.RecordBatch.from_arrays([pa.array(scores), pa.array(parts[own] // 2)], names=["score", "bad"])

    columns = ["url", "part", *(["needed"] if "needed" in urls.columns else [])]
    counts = (urls.select(*columns).mapInArrow(run, "score double, bad long").groupBy(F.lit(0).alias("all"), "score")
              .agg(F.count_if(F.col("bad") == 0).alias("good"), F.sum("bad").alias("bad")))
    ranked = cumulative_sums(counts, "all", "score", ["good", "bad"])
    good, bad = ranked.agg(F.max("cum_good"), F.max("cum_bad")).first()
    best = ranked.orderBy((F.col("cum_good") / good - F.col("cum_bad") / bad).desc(), "score").first()["score"]
    above = ranked.where(F.col("score") > best).agg(F.min("score")).first()[0]
    return best if above is None else (best + above) / 2


def fit_url_filter(urls: DataFrame, unwanted: tuple[str, ...] = UNWANTED_WORDS, max_strings: int = MAX_STRINGS) -> UrlFilter:
    """Learn from every URL in the column url, in which ``unwanted`` words of the host mark the rejected ones.

    The threshold comes from all URLs too, each scored by models of the half
    that it isn't in.  ``max_strings`` bounds what every task holds of the models, not what they know.
    """
    host = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))
    bad = F.coalesce(F.regexp_like(host, F.lit(rf"(^|[.-])({'|'.join(unwanted)})([.-]|$)")), F.lit(False))
    half = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2))
    known = urls.where("url IS NOT NULL").select("url", (2 * bad.cast("int") + half).cast("long").alias("part"))
    strings, counts = count_strings(known, max_strings)
    if not all(counts[:, own].any() for own in (BAD, GOOD)):
        return UrlFilter(None)

    def learned(*parts: tuple[int, ...]) -> UrlFilter:
        # A half without URLs of a kind leaves that kind's model to the other half.
        used = tuple(own if counts[:, own].any() else whole for own, whole in zip(parts, (BAD, GOOD), strict=True))
        return UrlFilter(tuple(MarkovModel(strings, counts[:, own].sum(axis=1)) for own in used), parts=used)

    order, held = strings >> np.uint64(56), np.unique(strings >> np.uint64(8))
    # Every byte ends one string of each order, unless strings were left out.
    rest = None if counts[order == 0].sum() == counts[order == ORDER].sum() else rare_strings(known, held)
    whole = learned(BAD, GOOD)
    whole.threshold = best_threshold(with_rare_strings(known, held, rest), [learned((3 - half,), (1 - half,)) for half in (0, 1)])
    whole.rest = rest
    return whole


def judge_urls(urls: DataFrame, model: UrlFilter, rules=DOMAIN_RULES) -> DataFrame:
    """host, path, rule, verdict and url_score for each row; page_id is kept.

    The host is what follows the first ``://``, with A-Z in lower case; without
    one, host and path are empty.  The longest rule whose host the URL's host
    equals or lies under, and whose path starts the URL's, gives the verdict;
    else the model does.  A null or empty URL scores 0.
    """
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)

    held = np.union1d(model.models[0].before, model.models[1].before) if model.models else np.zeros(0, np.uint64)
    scorer = replace(model, rest=None)  # a table can't go to the tasks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page, url, needed = batch.columns
            yield pa.RecordBatch.from_arrays([page, url, pa.array(scorer.score(url, needed), pa.float64())], names=["page_id", "url", "url_score"])

    scored = with_rare_strings(urls.select("page_id", "url"), held, model.rest).mapInArrow(run, "page_id long, url string, url_score double")
    parts = scored.withColumn("host", F.coalesce(host, F.lit(""))).withColumn("path", F.coalesce(path, F.lit("")))
    rule = verdict = None
    for kind, domain, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == domain) | F.endswith("host", F.lit("." + domain))) & F.startswith("path", F.lit(start))
        rule = F.when(fits, domain + start) if rule is None else rule.when(fits, domain + start)
        verdict = F.when(fits, kind) if verdict is None else verdict.when(fits, kind)
    by_model = F.when(F.col("url_score") > model.threshold, "block").otherwise("allow")
    return parts.select("page_id", "host", "path", (rule if rules else F.lit(None).cast("string")).alias("rule"),
                        (verdict.otherwise(by_model) if rules else by_model).alias("verdict"), "url_score")
