"""Remove every byte covered by a string of 200 bytes that starts anywhere else as well.

Whether such a string repeats is read off a suffix array: equal strings are
neighbours in it.  Sorting the suffixes of a whole collection at once is not
needed.  Each 200-byte string is dealt out by its anchor, the 80 bytes inside
it with the smallest hash; equal strings have equal anchors, and strings whose
anchor occurs once in the collection can't repeat.  The rest are sorted anchor
by anchor with deep-shallow sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from txnrisk.llm.text_bytes import SpanHasher, slices

LENGTH = 200
ANCHOR = 80
SHALLOW = 16
CHUNK_BYTES = 1 << 20


def byte_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; numbers compare as the bytes do."""
    wide = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = wide[: len(data)].copy()
    for i in range(1, 8):
        out = (out << np.uint64(8)) | wide[i : i + len(data)]
    return out


def divide(order: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group by key; equal keys form the new groups, numbered by where they begin."""
    by = np.argsort(key) if not group.any() else np.lexsort((key, group))
    order, group, key = order[by], group[by], key[by]
    new = np.ones(len(order), bool)
    new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
    return order, np.flatnonzero(new)[np.cumsum(new) - 1]


def tied(group: np.ndarray) -> np.ndarray:
    """Which members of sorted groups are not alone."""
    out = np.zeros(len(group), bool)
    out[1:] = same = group[1:] == group[:-1]
    out[:-1] |= same
    return out


def repeated_suffixes(data: np.ndarray, suffixes: np.ndarray, length: int = LENGTH, shallow: int = SHALLOW) -> np.ndarray:
    """Deep-shallow sort of suffixes; tells which share their first ``length`` bytes with another one.

    A multikey quicksort, of eight bytes at a time, orders the suffixes to the
    shallow depth.  Groups still tied there go into blind tries: a node skips
    the bytes that all its suffixes share and branches where the first of them
    differ.  Suffixes that reach ``length`` together are equal.
    """
    key_at = byte_words(data)
    rest = np.uint64(64 - 8 * (length % 8)) if length % 8 else np.uint64(0)

    def key(positions: np.ndarray, depth: int | np.ndarray) -> np.ndarray:
        found = key_at[np.minimum(positions + depth, len(data) - 1)]
        return np.where(np.asarray(depth) + 8 > length, found >> rest, found) if rest else found

    repeated = np.zeros(len(suffixes), bool)
    order, group = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    for depth in range(0, min(shallow, length), 8):
        order, group = divide(order, group, key(suffixes[order], depth))
        open_ = tied(group)
        order, group = order[open_], group[open_]
    depth = np.full(len(order), min(-(-min(shallow, length) // 8) * 8, length))
    while len(order):
        # The skipped bytes: as far as every suffix of a node agrees with its first.
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff([*first, len(order)])
        leader = np.repeat(order[first], sizes)
        agree, live = depth.copy(), np.flatnonzero(depth < length)
        while len(live):
            same = key(suffixes[order[live]], agree[live]) == key(suffixes[leader[live]], agree[live])
            live = live[same]
            agree[live] += 8
            live = live[agree[live] < length]
        depth = np.repeat(np.minimum.reduceat(agree, first), sizes)
        equal = depth >= length
        repeated[order[equal]] = True
        order, group, depth = order[~equal], group[~equal], depth[~equal]
        if not len(order):
            break
        by, new = divide(np.arange(len(order)), group, key(suffixes[order], depth))
        order, depth, group = order[by], depth[by] + 8, new
        open_ = tied(group)
        order, group, depth = order[open_], group[open_], depth[open_]
    return repeated


def find_anchors(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: anchor hash, content hash, text, start in it, number of strings."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hasher.load(data)
    hashes = hasher.windows(ANCHOR)
    # Upper hash bits with the position: the minimum is the smallest hash, the leftmost of equal ones.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, LENGTH - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(count + 1, bool)
    sizes = np.diff(offsets)
    for a, b in zip(offsets[:-1][sizes >= LENGTH], offsets[1:][sizes >= LENGTH], strict=True):
        inside[a : b - LENGTH + 1] = True
    inside[count] = False
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2] | (at[1:] != at[:-1])
    first[offsets[:-1][(offsets[:-1] < count) & (sizes >= LENGTH)]] = True
    starts = np.flatnonzero(first)
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | np.concatenate([first[1:], [True]])))
    text = np.searchsorted(offsets, starts, "right") - 1
    content = hasher.spans(starts, stops + LENGTH)
    return hashes[at[starts]].astype(np.int64), content.astype(np.int64), text, starts - offsets[text], stops - starts + 1


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        for first, data, offsets in slices(batch.column(2)):
            anchor, content, text, start, count = find_anchors(data, offsets, hasher)
            rows = pa.array(text + first)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), batch.column(0).take(rows), batch.column(1).take(rows),
                                              pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                                             names=["anchor", "content", "doc_id", "text_hash", "start", "count"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of whole anchors, about CHUNK_BYTES at a time; rows come sorted by anchor."""
    names = ["anchor", "content", "first", "last"]

    def sort(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        texts = rows["bytes"].combine_chunks().cast(pa.large_binary())
        _, data, offsets = next(slices(pa.Array.from_buffers(pa.large_string(), len(texts), texts.buffers(), offset=texts.offset), 1 << 40))
        count, copies = rows["count"].to_numpy().astype(np.int64), rows["copies"].to_numpy()
        piece = np.repeat(np.arange(len(count)), count)
        shift = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        repeated = repeated_suffixes(data, offsets[piece] + shift) | (copies[piece] > 1)
        # Runs of repeated strings within each piece.
        new = repeated.copy()
        new[1:] &= ~repeated[:-1] | (piece[1:] != piece[:-1])
        end = repeated.copy()
        end[:-1] &= ~repeated[1:] | (piece[1:] != piece[:-1])
        a, b = np.flatnonzero(new), np.flatnonzero(end)
        return pa.RecordBatch.from_arrays([rows["anchor"].combine_chunks().take(pa.array(piece[a])), rows["content"].combine_chunks().take(pa.array(piece[a])),
                                           pa.array(shift[a].astype(np.int32)), pa.array(shift[b].astype(np.int32))], names=names)

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > CHUNK_BYTES:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield sort(table[:cut])
                held, size = table[cut:].to_batches(), table[cut:].nbytes
    if held and sum(map(len, held)):
        yield sort(pa.Table.from_batches(held))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash and spans (arrays of start and end byte, which may overlap) of all texts with repeated strings."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    strings = texts.mapInArrow(_strings, "anchor long, content long, doc_id long, text_hash long, start int, count int")
    shared = strings.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    candidates = strings.join(shared, "anchor").checkpoint()
    # Equal contents are sorted once; the first place where one stands supplies its bytes.
    contents = (candidates.groupBy("anchor", "content", "count")
                .agg(F.count("*").alias("copies"), F.min(F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "text_hash", "start")).alias("at")))
    wanted = contents.groupBy("at.id", "at.text_hash").agg(F.collect_list(F.struct("anchor", "content", "count", "copies", "at.start")).alias("pieces"))
    pieces = texts.withColumn("id", F.coalesce("doc_id", F.lit(-(2**63)))).join(wanted, ["id", "text_hash"])
    pieces = (pieces.select(F.col("text").cast("binary").alias("bytes"), F.explode("pieces").alias("piece"))
              .select("piece.anchor", "piece.content", "piece.count", "piece.copies", F.expr(f"substring(bytes, piece.start + 1, piece.count + {LENGTH - 1})").alias("bytes"))
              .repartition("anchor").sortWithinPartitions("anchor"))
    repeats = pieces.mapInArrow(_repeats, "anchor long, content long, first int, last int")
    return (candidates.join(repeats, ["anchor", "content"])
            .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + LENGTH).alias("end"))).alias("spans")))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining spans as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents`` with kept (the remaining bytes) and removed (maximal spans of the input).

    A null text counts as empty.  Repeated rows repeat each other's strings, so
    of texts of 200 bytes or more nothing is left in either.  Matches may begin
    or end inside a character; kept is binary for that reason.
    """
    names = [c for c in documents.columns if c not in ("kept", "removed")]
    rows = documents.select(*[F.col(f"`{c}`") for c in names])
    spans = repeated_spans(documents).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    joined = rows.join(spans, rows["doc_id"].eqNullSafe(spans["_id"]) & (F.xxhash64(rows["text"]) == spans["_hash"]), "left").drop("_id", "_hash")
    at = names.index("text")
    span = StructType().add("start", IntegerType()).add("end", IntegerType())
    schema = rows.schema.add("kept", BinaryType()).add("removed", ArrayType(span))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(batch.column(at), batch.column(len(names)), strict=True):
                data, spans = (text.as_py() or "").encode(), merged([(x["start"], x["end"]) for x in found.as_py() or ()])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *[e for _, e in spans]], [*[s for s, _ in spans], len(data)], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(kept, pa.binary()), pa.array(removed, kind)], names=[*names, "kept", "removed"])

    return joined.mapInArrow(cut, schema)

