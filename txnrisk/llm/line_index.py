"""Removal of lines that many documents share, with an index that documents can join and leave.

The index counts for every line the documents that hold it, exactly.  For each
shard of the lines a cuckoo filter holds those that have reached the limit: a
small table of fingerprints that lines can also be deleted from.  A document's
lines are looked up in the filters, and the few that pass are confirmed by the
counts.  A document that leaves takes its counts along, so lines that only it
had pushed over the limit come back.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import work_dir
from txnrisk.llm.text_bytes import mix

LIMIT = 10
SHARDS = 256
# Lines, counted once for each document, that one more shard is made for.
SHARD_LINES = 1 << 20
# Fewer lines than this can each make up more than one part in so many of all lines.
COMMON = 10_000
BUCKET = 4
KICKS = 500
BLANK = b" \t\n\r\v\f"


def line_key(line: bytes) -> tuple[int, int] | None:
    """128-bit digest of a line without outer white space and with A-Z lower-cased; None for a blank line."""
    line = line.strip(BLANK).lower()
    return struct.unpack("<qq", hashlib.blake2b(line, digest_size=16).digest()) if line else None


class CuckooFilter:
    """A set of keys as 16-bit fingerprints, each in one of two buckets of four.

    It may hold keys that were never inserted, but never misses one that was.
    If a fingerprint finds no place, the filter becomes full: then it holds
    every key, until it is built anew.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots.reshape(-1, BUCKET)

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for twice as many keys, at least."""
        return cls(np.zeros(BUCKET * (1 << max(1, (keys - 1).bit_length() - 1)), np.uint16))

    @property
    def full(self) -> bool:
        return not len(self.slots)

    def places(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        mark = np.maximum(b.astype(np.uint64) & np.uint64(0xFFFF), np.uint64(1))
        one = (a.astype(np.uint64) >> np.uint64(32)) & np.uint64(len(self.slots) - 1)
        return mark.astype(np.uint16), one.astype(np.int64), self.other(one, mark).astype(np.int64)

    def other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket.astype(np.uint64) ^ (mix(mark.astype(np.uint64)) & np.uint64(len(self.slots) - 1))

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(a), bool)
        mark, one, two = self.places(a, b)
        return ((self.slots[one] == mark[:, None]) | (self.slots[two] == mark[:, None])).any(1)

    def insert(self, a: np.ndarray, b: np.ndarray) -> None:
        if self.full:
            return
        for mark, one, two in zip(*self.places(a, b), strict=True):
            for bucket in (one, two):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = mark
                    break
            else:
                if not self._move(mark, two):
                    self.slots = self.slots[:0]
                    return

    def _move(self, mark: np.uint16, bucket: int) -> bool:
        """Put the fingerprint in place of another one, that one into its other bucket, and so on."""
        for kick in range(KICKS):
            mark, self.slots[bucket, kick % BUCKET] = self.slots[bucket, kick % BUCKET], mark
            bucket = int(self.other(np.array([bucket]), np.array([mark]))[0])
            free = np.flatnonzero(self.slots[bucket] == 0)
            if len(free):
                self.slots[bucket, free[0]] = mark
                return True
        return False

    def delete(self, a: np.ndarray, b: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        if self.full:
            return
        for mark, one, two in zip(*self.places(a, b), strict=True):
            bucket = one if (self.slots[one] == mark).any() else two
            self.slots[bucket, np.argmax(self.slots[bucket] == mark)] = 0


@dataclass(frozen=True)
class LineIndex:
    """One state of the index: tables under ``path`` that later states leave as they are."""

    path: str
    limit: int
    shards: int

    def counts(self, spark: SparkSession) -> DataFrame:
        """a, b (the line's key), before and n: documents that held it in the state before, and that hold it now."""
        return spark.read.parquet(f"{self.path}/counts")

    def filters(self, spark: SparkSession) -> DataFrame:
        """shard and slots: the filter of each shard that has lines at the limit."""
        return spark.read.parquet(f"{self.path}/filters")


def document_lines(documents: DataFrame, skip: frozenset = frozenset()) -> DataFrame:
    """doc_id, text_hash and key (a, b) of each distinct line of every document that isn't blank or in ``skip``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(2)):
                lines = {line_key(line) for line in (text.as_py() or "").encode().split(b"\n")} - skip - {None}
                rows += [row] * len(lines)
                found += lines
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(a), pa.array(b)], names=["doc_id", "text_hash", "a", "b"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(keys, "doc_id long, text_hash long, a long, b long")


def add_documents(documents: DataFrame, index: LineIndex | None = None, limit: int = LIMIT) -> LineIndex:
    """The index with these documents as well; without an index a new one for lines in ``limit`` documents or more.

    Every row counts as a document, also if it repeats another one.
    """
    return _changed(documents, 1, index, index.limit if index else limit)


def remove_documents(documents: DataFrame, index: LineIndex) -> LineIndex:
    """The index as if these documents, all added before, had never been."""
    return _changed(documents, -1, index, index.limit)


def _changed(documents: DataFrame, step: int, index: LineIndex | None, limit: int) -> LineIndex:
    spark = documents.sparkSession
    path = f"{work_dir(spark)}/lines/{uuid.uuid4().hex}"
    change = document_lines(documents).groupBy("a", "b").agg((F.count("*") * step).alias("change"))
    if index:
        known = index.counts(spark).select("a", "b", F.col("n").alias("before"), F.lit(0).cast("long").alias("change"))
        change = known.unionByName(change.withColumn("before", F.lit(0).cast("long"))).groupBy("a", "b").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
    else:
        change = change.withColumn("before", F.lit(0).cast("long"))
    change.select("a", "b", "before", (F.col("before") + F.col("change")).alias("n")).where("n > 0 OR before > 0").write.parquet(f"{path}/counts")
    if not index:
        lines = spark.read.parquet(f"{path}/counts").agg(F.sum("n")).first()[0] or 0
        index = LineIndex("", limit, max(SHARDS, 1 << (lines // SHARD_LINES).bit_length()))
    new = LineIndex(path, limit, index.shards)
    _changed_filters(spark, index, new).write.parquet(f"{path}/filters")
    return new


def _shard(index: LineIndex):
    return F.pmod("a", F.lit(index.shards)).cast("int").alias("shard")


def _changed_filters(spark: SparkSession, old: LineIndex, new: LineIndex) -> DataFrame:
    """Lines that reached the limit go into their shard's filter, those that fell below it are deleted.

    A filter that got too small is built anew from all lines of its shard at the limit.
    """
    lines = new.counts(spark).where(f"n >= {new.limit} OR before >= {new.limit}").select(_shard(new), "a", "b", "before", "n")
    needs = lines.groupBy("shard").agg(F.count_if(F.col("n") >= new.limit).alias("need"))
    had = old.filters(spark) if old.path else spark.createDataFrame([], "shard int, slots binary")
    # One row for each shard.
    state = needs.join(had, "shard", "full").withColumn("need", F.coalesce("need", F.lit(0)))
    state = state.withColumn("anew", F.coalesce(F.octet_length("slots"), F.lit(0)) < 3 * F.col("need"))  # two bytes a slot
    wanted = lines.join(state.select("shard", "anew"), "shard").where(
        f"anew AND n >= {new.limit} OR NOT anew AND (n >= {new.limit}) <> (before >= {new.limit})")
    rows = state.select("shard", "need", F.when(~F.col("anew"), F.col("slots")).alias("slots"), *(F.lit(None).cast("long").alias(c) for c in ("a", "b", "n"))).unionByName(
        wanted.select("shard", F.lit(None).cast("long").alias("need"), F.lit(None).cast("binary").alias("slots"), "a", "b", "n"))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, None
        for part in _by_shard(batches):
            if part.column("need")[0].is_valid:
                if held:
                    yield _row(shard, held)
                shard, slots = part.column("shard")[0].as_py(), part.column("slots")[0].as_py()
                held = CuckooFilter.sized(part.column("need")[0].as_py()) if slots is None else CuckooFilter(np.frombuffer(slots, np.uint16).copy())
                part = part.slice(1)
            a, b, n = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("a", "b", "n"))
            held.delete(a[n < new.limit], b[n < new.limit])
            held.insert(a[n >= new.limit], b[n >= new.limit])
        if held:
            yield _row(shard, held)

    def _row(shard: int, held: CuckooFilter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([held.slots.tobytes()])], names=["shard", "slots"])

    return rows.repartition("shard").sortWithinPartitions("shard", F.col("need").isNull()).mapInArrow(update, "shard int, slots binary")


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches sorted by shard where the shard changes."""
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def shared_lines(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Those of the lines (doc_id, text_hash, a, b) that have reached the index's limit."""
    spark, names = lines.sparkSession, lines.columns
    none = [F.lit(None).cast("long").alias(c) for c in names]
    rows = index.filters(spark).select("shard", "slots", *none).unionByName(lines.select(_shard(index), F.lit(None).cast("binary").alias("slots"), *names))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, None
        for part in _by_shard(batches):
            if part.column("slots")[0].is_valid:
                shard, held = part.column("shard")[0].as_py(), CuckooFilter(np.frombuffer(part.column("slots")[0].as_py(), np.uint16))
                part = part.slice(1)
            if len(part) and shard == part.column("shard")[0].as_py():
                found = held.holds(part.column("a").to_numpy(), part.column("b").to_numpy())
                yield part.select(names).filter(pa.array(found))

    passed = rows.repartition("shard").sortWithinPartitions("shard", F.col("slots").isNull()).mapInArrow(look_up, lines.schema)
    return passed.join(index.counts(spark).where(f"n >= {index.limit}").select("a", "b"), ["a", "b"])


def drop_shared_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """doc_id, text without the lines that have reached the limit, n_lines before and n_dropped, for every row.

    Lines end at a line feed; a null or empty text is one empty line.  Blank lines
    always stay.  Other columns are not read.  The few lines that make up a large
    part of all lines go to every task as a list, so that none of them gathers its
    documents in one task.
    """
    spark = documents.sparkSession
    counts = index.counts(spark)
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = frozenset((r["a"], r["b"]) for r in counts.where(F.col("n") >= max(index.limit, total // COMMON + 1)).select("a", "b").collect())
    found = shared_lines(document_lines(documents, common), index).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("a", "b")).alias("shared"))
    rows = documents.select("doc_id", "text")
    marks = found.select(F.col("doc_id").alias("id"), "text_hash", "shared")
    joined = rows.join(marks, rows["doc_id"].eqNullSafe(marks["id"]) & (F.xxhash64(rows["text"]) == marks["text_hash"]), "left").select("doc_id", "text", "shared")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, shared in zip(batch.column(1), batch.column(2), strict=True):
                lines = (text.as_py() or "").encode().split(b"\n")
                gone = common.union((s["a"], s["b"]) for s in shared.as_py() or ())
                kept = [line for line in lines if line_key(line) not in gone]
                texts.append(b"\n".join(kept).decode())
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                                             names=["doc_id", "text", "n_lines", "n_dropped"])

    return joined.mapInArrow(drop, "doc_id long, text string, n_lines long, n_dropped long")
