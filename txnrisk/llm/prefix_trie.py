"""The trie of conversation prefixes, read off the sorted conversations.

Sorted by their turns, all conversations that begin alike are neighbours.  The
number of turns that each shares with the one before it (its LCP) is enough to
find who else begins as it does: the members of a prefix of d turns lie between
the nearest LCPs below d on its left and right.  Both ends are found by binary
search over a sparse table of range minimums, for all prefixes at once.

The sort is spread over ranges, and tasks go through theirs in runs of a bounded
number of turns.  A prefix whose members lie in several runs gets a row from
each; these few rows are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import work_dir

RUN_TURNS = 1 << 17
KEY_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"
NODES = ("node binary, conv_id long, depth long, parent binary, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, first_end long, ends string, ends_sha256 string")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id and turns: for each conversation its turns in order, each as a digest (key) and its number of words.

    A null role or text counts as empty.  Null turn numbers come first; equal
    ones are ordered by role, by the first 64 characters of the text, then by
    digest.  Repeated rows are turns of their own.  Rows without a conversation
    are left out.  Only digests are gathered, never texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("start"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("key"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    return (conversations.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t")).groupBy("conv_id")
            .agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words"))).alias("turns")))


class RangeMinimum:
    """Minimum of any stretch of an array: level k holds the minimums of all stretches of 2**k entries."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, step = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The minimum of each non-empty stretch, from two stretches of a level that cover it."""
        found = np.zeros(len(starts), self.levels[0].dtype)
        level = np.frexp(ends - starts)[1] - 1
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][starts[at]], self.levels[k][ends[at] - 2**k])
        return found


def member_starts(lcp: RangeMinimum, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """First conversation that shares ``depths`` turns with each of ``rows``: the nearest at or before it with a lower LCP."""
    at = rows.copy()
    for k in range(len(lcp.levels) - 1, -1, -1):
        left = at - 2**k + 1
        jump = (left >= 0) & (lcp.levels[k][np.maximum(left, 0)] >= depths)
        at[jump] -= 2**k
    return np.maximum(at, 0)


def member_ends(lcp: RangeMinimum, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """One past the last conversation that shares ``depths`` turns with each of ``rows``: the nearest after it with a lower LCP."""
    at = rows + 1
    for level in reversed(range(len(lcp.levels))):
        minimums = lcp.levels[level]
        jump = (at < len(minimums)) & (minimums[np.minimum(at, len(minimums) - 1)] >= depths)
        at[jump] += 2**level
    return at


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two sequences have in common at their start."""
    size = min(len(a), len(b)) // KEY_BYTES
    one, two = (np.frombuffer(x, np.uint64, 2 * size).reshape(-1, 2) for x in (a, b))
    return int(np.argmin(np.append((one == two).all(1), False)))


def neighbour_lcps(paths: list[bytes]) -> np.ndarray:
    """For each sequence the number of turns that it shares with the one before it; 0 for the first."""
    sizes = np.array([len(p) for p in paths]) // KEY_BYTES
    first = np.cumsum(sizes) - sizes
    keys = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    lcp, live, depth = np.zeros(len(paths), np.int64), np.arange(1, len(paths)), 0
    while len(live):
        live = live[np.minimum(sizes[live], sizes[live - 1]) > depth]
        live = live[(keys[first[live] + depth] == keys[first[live - 1] + depth]).all(1)]
        depth += 1
        lcp[live] = depth
    return lcp


def prefix_ids(path: bytes, count: int) -> list[bytes]:
    """Digests of the first 0 to ``count`` turns."""
    digest = hashlib.md5()
    out = [digest.digest()]
    for at in range(0, count * KEY_BYTES, KEY_BYTES):
        digest.update(path[at : at + KEY_BYTES])
        out.append(digest.digest())
    return out


def trie_nodes(ids: np.ndarray, paths: list[bytes], words: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """The nodes of a run of sorted conversations.

    before and after: the turns that the first one shares with the conversation
    before the run, and the last one with that after it; -1 at the ends of the
    table.  Nodes that reach beyond the run have an id (node) and the members'
    ids in place of their digest.  All counts are such that the rows of a node
    from several runs add up.
    """
    rows = len(ids)
    sizes = np.array([len(p) for p in paths]) // KEY_BYTES
    shared = neighbour_lcps(paths)
    shared[0] = -1
    lcp, smallest = RangeMinimum(shared), RangeMinimum(ids)
    # Each prefix at the first conversation that has it, ordered by conversation and depth.
    new = sizes - shared
    first = np.append(0, np.cumsum(new))
    row = np.repeat(np.arange(rows), new)
    depth = np.arange(len(row)) - first[row] + shared[row] + 1
    end = member_ends(lcp, row, depth)
    begun = (row > 0) | (depth > before)
    word = np.zeros(len(row), np.int64)
    word[depth > 0] = words[(np.cumsum(sizes) - sizes)[row[depth > 0]] + depth[depth > 0] - 1]
    # The parent stands where the members of the prefix without its last turn begin.
    child = np.flatnonzero(depth > 0)
    above = member_starts(lcp, row[child], depth[child] - 1)
    parent = np.full(len(row), -1)
    parent[child] = first[above] + depth[child] - 1 - shared[above] - 1
    children = np.bincount(parent[child][begun[child]], minlength=len(row))
    # A leaf is counted at the last conversation that ends there; what lies below a node follows it without a gap.
    follows = np.append(shared[1:], after)
    leaves = np.append(0, np.cumsum(follows < sizes))
    saved = np.append(0, np.cumsum((end - row - begun) * word))
    member = smallest.of(row, end)
    # Equal conversations stand side by side, in the order of their ids.
    same = np.append(False, (shared[1:] == sizes[1:]) & (sizes[1:] == sizes[:-1]))
    starts = np.flatnonzero(~same)
    stops = np.append(starts[1:], rows)
    text = ids.astype(str)
    ends = np.full(len(row), "", object)
    first_end = np.zeros(len(row), np.int64)
    last = first[starts + 1] - 1
    ends[last] = [",".join(text[a:b]) for a, b in zip(starts, stops, strict=True)]
    first_end[last] = ids[starts]
    open_ = ((row == 0) & (depth <= before)) | ((end == rows) & (depth <= after))
    node = np.full(len(row), None, object)
    for at, path, limit in ((0, paths[0], before), (rows - 1, paths[-1], after)):
        if limit >= 0:
            depths = np.arange(limit + 1)
            top = member_starts(lcp, np.full(limit + 1, at), depths)
            node[first[top] + depths - shared[top] - 1] = prefix_ids(path, limit)
    above_open = (parent >= 0) & open_[parent]
    none = hashlib.sha256().hexdigest()
    digest = [None if o else hashlib.sha256(e.encode()).hexdigest() if e else none for o, e in zip(open_, ends, strict=True)]
    return pa.RecordBatch.from_arrays([
        pa.array(node, pa.binary()), pa.array(member), pa.array(depth), pa.array(np.where(above_open, node[parent], None), pa.binary()),
        pa.array(member[parent], mask=(parent < 0) | above_open), pa.array(end - row), pa.array(children), pa.array(leaves[end] - leaves[row]),
        pa.array(saved[first[end]] - saved[:-1]), pa.array(first_end), pa.array(ends, pa.string(), mask=~open_), pa.array(digest, pa.string())],
        names=[c.split()[0] for c in NODES.split(", ")])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last sequence of a partition."""
    first = last = None
    for batch in batches:
        if len(batch):
            first = batch.column(1)[0] if first is None else first
            last = batch.column(1)[len(batch) - 1]
    if first is not None:
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([first.as_py()]), pa.array([last.as_py()])], names=["part", "first", "last"])


def _borders(ranges: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition the turns shared across its lower and its upper border."""
    edges = ranges.mapInArrow(_edges, "part long, first binary, last binary")
    pairs = edges.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("last"))  # one row for each partition

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [-1 if b is None else shared_turns(a, b) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared, pa.int64())], names=["part", "shared"])

    found = sorted((r["part"], r["shared"]) for r in pairs.mapInArrow(compare, "part long, shared long").collect())
    return {part: (shared, after) for (part, shared), (_, after) in zip(found, [*found[1:], (0, -1)], strict=False)}


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each node; they come together, in the order of their ends."""
    names = [c.split()[0] for c in NODES.split(", ")]
    held: dict | None = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held is None or held["node"] != row["node"]:
                if held:
                    done.append(held)
                held = row | {"sha": hashlib.sha256(), "any": False}
            else:
                held["conv_id"] = min(held["conv_id"], row["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    held[name] += row[name]
            if row["ends"]:
                held["sha"].update(("," * held["any"] + row["ends"]).encode())
                held["any"] = True
        if done:
            yield _finished(done, names)
    if held:
        yield _finished([held], names)


def _finished(nodes: list[dict], names: list[str]) -> pa.RecordBatch:
    rows = [n | {"ends": None, "ends_sha256": n["sha"].hexdigest()} for n in nodes]
    kinds = {"node": pa.binary(), "parent": pa.binary(), "ends": pa.string(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kinds.get(c, pa.int64())) for c in names], names=names)


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``sequences`` (conv_id and turns, see ``turn_sequences``).

    conv_id is the smallest member, parent_conv_id that of the prefix with one
    turn less; n_convs counts the members, n_children the prefixes with one turn
    more, n_leaves the childless ones from here on; saved_tokens are the words
    that needn't be stored again if each prefix from here on is stored once;
    ends_sha256 digests the ids of those that end here.  Conversations without
    turns (null or empty) are members of the root.  An empty table has no node.
    """
    spark = sequences.sparkSession
    work_dir(spark)
    path = F.unhex(F.array_join(F.col("turns.key"), ""))
    sorted_by = sequences.select("conv_id", F.coalesce(path, F.lit(b"")).alias("path"), F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))
    # Long sequences are dealt out by their start; the whole of it only orders them within a task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = sorted_by.repartitionByRange(parts, F.substring("path", 1, 64 * KEY_BYTES), "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    borders = _borders(ranges)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = borders.get(TaskContext.get().partitionId(), (-1, -1))
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            if sum(len(b.column(2).flatten()) + len(b) for b in held) >= RUN_TURNS:
                border = shared_turns(held[-1].column(1)[len(held[-1]) - 1].as_py(), batch.column(1)[0].as_py())
                yield run(held, before, border)
                held, before = [], border
            held.append(batch)
        if held:
            yield run(held, before, after)

    def run(held: list[pa.RecordBatch], before: int, after: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        words = np.concatenate([b.column(2).flatten().to_numpy(zero_copy_only=False) for b in held]).astype(np.int64)
        return trie_nodes(table["conv_id"].to_numpy(), table["path"].to_pylist(), words, before, after)

    found = ranges.mapInArrow(nodes, NODES).checkpoint()
    across = found.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", F.col("ends") != "", "first_end").mapInArrow(_merge, NODES).checkpoint()
    whole = found.where("node IS NULL").unionByName(across)
    names = across.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return whole.where("parent IS NULL").select(columns).unionByName(
        whole.where("parent IS NOT NULL").join(names, "parent").withColumn("parent_conv_id", F.col("above")).select(columns))
