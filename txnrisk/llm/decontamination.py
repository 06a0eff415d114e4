"""Find documents that hold passages of benchmark items, also when their parts are reordered.

Documents and items that share a run of five words are compared by greedy
string tiling: the longest common runs of words are marked first, each word at
most once, and the marked share of the item is its coverage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.llm.text_bytes import LOWER, NO_WORD, SpanHasher, member_of, mix, slices, words

LEAST_WORDS = 5
LEAST_COVERAGE = 0.75
BLOCK_BYTES = 8 << 20
FACTORS = np.random.default_rng(13).integers(0, 2**63, LEAST_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MODULUS = (1 << 61) - 1


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hash of each word of each text; case and ASCII punctuation don't count."""
    hasher = SpanHasher()
    for _, data, offsets in slices(texts):
        data = LOWER[data]
        hasher.load(data)
        starts, ends, bounds = words(data, offsets, NO_WORD)
        hashes = hasher.spans(starts, ends)
        yield from (hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))


def seeds(hashes: np.ndarray) -> np.ndarray:
    """Hash of each run of LEAST_WORDS words."""
    count = max(0, len(hashes) - LEAST_WORDS + 1)
    return mix(sum((hashes[i : i + count] * factor for i, factor in enumerate(FACTORS)), np.zeros(count, np.uint64)))


def running_hashes(tokens: list[int], marked: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """Karp-Rabin: position and hash of each run of ``size`` unmarked tokens, each from the one before."""
    top, value, length = pow(1_000_003, size, MODULUS), 0, 0
    for i, token in enumerate(tokens):
        if marked[i]:
            value = length = 0
            continue
        value = (value * 1_000_003 + token) % MODULUS
        length += 1
        if length > size:
            value = (value - tokens[i - size] * top) % MODULUS
        if length >= size:
            yield i - size + 1, value


def tiled(item: list[int], text: list[int], least: int = LEAST_WORDS) -> int:
    """Number of the item's tokens covered by common runs of ``least`` tokens or more, longest first."""
    marked = ([False] * len(item), [False] * len(text))
    size, covered = min(len(item), len(text)), 0
    while size >= least:
        at = defaultdict(list)
        for i, value in running_hashes(item, marked[0], size):
            at[value].append(i)
        runs = []
        for j, value in running_hashes(text, marked[1], size) if at else ():
            for i in at.get(value, ()):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and not marked[0][i + n] and not marked[1][j + n]:
                    n += 1
                if n >= size:
                    runs.append((-n, i, j))
        cut = False
        for n, i, j in sorted(runs):
            if any(marked[0][i : i - n]) or any(marked[1][j : j - n]):
                cut = True  # a longer run took some of its tokens; what is left of it may still be long enough
                continue
            marked[0][i : i - n] = marked[1][j : j - n] = [True] * -n
            covered -= n
        if not cut:
            size = max(least, size // 2) if size > least else 0
    return covered


class BenchmarkBlock:
    """Items of a benchmark with an index of their seeds."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        hashes = list(word_hashes(pa.array([text for _, text in items], pa.string())))
        self.items = [(item_id, own.tolist()) for (item_id, _), own in zip(items, hashes, strict=True)]
        self.of: dict[int, set[int]] = defaultdict(set)
        for i, own in enumerate(hashes):
            for seed in seeds(own).tolist():
                self.of[seed].add(i)
        self.of = dict(self.of)
        self.seeds = np.array(sorted(self.of), np.uint64)

    def leaks(self, hashes: np.ndarray) -> Iterator[tuple[int, float]]:
        """Id and coverage of each item that shares a seed with the text."""
        own = seeds(hashes)
        hits = np.flatnonzero(member_of(own, self.seeds))
        where: dict[int, list[int]] = defaultdict(list)
        for at in hits.tolist():
            for item in self.of[int(own[at])]:
                where[item].append(at)
        for item, places in where.items():
            # Only words within shared seeds can match; -1 keeps separate places apart.
            near: list[int] = []
            end = -1
            for at in places:
                if at > end and near:
                    near.append(-1)
                near += hashes[max(at, end) : at + LEAST_WORDS].tolist()
                end = at + LEAST_WORDS
            item_id, tokens = self.items[item]
            yield item_id, tiled(tokens, near) / len(tokens)


def benchmark_blocks(benchmark: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about ``limit`` bytes of text, so that no more than one is held at a time."""
    items, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        items.append((row.item_id, row.text))
        size += len(row.text)
        if size >= limit:
            yield BenchmarkBlock(items)
            items, size = [], 0
    if items:
        yield BenchmarkBlock(items)


def leaked_items(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """doc_id, item_id and coverage of each item of which a document holds the share ``least`` or more.

    Every document is compared with every block of the benchmark.  Items of
    fewer than five words and null or empty texts match nothing.  Repeated rows
    are reported as often as they occur.
    """
    schema = "doc_id long, item_id long, coverage double"
    found = documents.sparkSession.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], block: BenchmarkBlock = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id.as_py(), item, share) for doc_id, hashes in zip(batch.column(0), word_hashes(batch.column(1)), strict=True)
                        for item, share in block.leaks(hashes) if share >= least]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                    zip(*rows, strict=True) if rows else ([], [], []), (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["doc_id", "item_id", "coverage"])

        found = found.unionByName(documents.select("doc_id", "text").mapInArrow(run, schema))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """The rows of ``documents`` that hold less than the share ``least`` of every item; each row is judged by its own text."""
    at = documents.columns.index("text")
    for block in benchmark_blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], block: BenchmarkBlock = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [all(share < least for _, share in block.leaks(hashes)) for hashes in word_hashes(batch.column(at))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
