"""Near-duplicate documents: an exact similarity join of shingle sets by token-combination prefixes.

Tokens are hashes of five-word shingles.  They have one order for all
documents, rare tokens before frequent ones.  Two sets with a Jaccard
similarity of 0.75 or more share a token early in that order.  If it is rare,
it is indexed alone.  If not, all tokens they share are frequent ones, and then
two neighbouring tokens of one set are neighbours in the other one too; such
pairs are indexed, from a prefix that is longer for that reason.  Documents
that meet in the index are compared by bit sketches, which limit how similar two
sets can be, and those that may be similar are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.text_bytes import LOWER, WHITE_SPACE, SpanHasher, member_of, mix, slices, words
from txnrisk.operators.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 75
# Tokens seen in this many documents are frequent, as long as there are no more than FREQUENT_TOKENS of them.
FREQUENT_TOKENS = 1 << 20
LEAST_FREQUENT = 20
CHUNK_TOKENS = 4 << 20
# Sets of one group that are compared in one task: twice as many at most.
BLOCK_SETS = 512
FACTORS = np.random.default_rng(17).integers(0, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, hasher: SpanHasher) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text.

    A-Z are lower-cased and ASCII white space separates words.  A text of one to
    four words has one shingle, a null, empty or blank text none.
    """
    for _, data, offsets in slices(texts):
        data = LOWER[data]
        hasher.load(data)
        starts, ends, bounds = words(data, offsets, WHITE_SPACE)
        hashes = hasher.spans(starts, ends)
        count = max(0, len(hashes) - SHINGLE_WORDS + 1)
        shingles = mix(sum((hashes[i : i + count] * FACTORS[i] for i in range(SHINGLE_WORDS)), np.zeros(count, np.uint64)))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            elif a == b:
                yield np.zeros(0, np.uint64)
            else:  # the number of words keeps a short text apart from all others
                yield mix((hashes[a:b] * FACTORS[: b - a]).sum(keepdims=True) + FACTORS[-1:] * np.uint64(b - a))


def set_id(tokens: np.ndarray) -> int:
    """A 63-bit name of a set; the empty set is -1."""
    return int(mix(mix(tokens).sum(keepdims=True) * FACTORS[0] + (tokens * FACTORS[1]).sum(keepdims=True))[0] >> np.uint64(1)) if len(tokens) else -1


def frequent_tokens(documents: DataFrame) -> np.ndarray:
    """The tokens that most documents share, sorted, FREQUENT_TOKENS at most.

    Tasks report the tokens that they see in several documents.  Which tokens
    count as frequent only decides how they are indexed, not what is found.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = SpanHasher(), [], 0

        def part() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].astype(np.int64)), pa.array(counts[often])], names=["token", "n"])

        for batch in batches:
            for tokens in shingle_sets(batch.column(0), hasher):
                held.append(tokens)
                size += len(tokens)
                if size > CHUNK_TOKENS:
                    yield part()
                    held, size = [], 0
        yield part()

    counts = (documents.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= LEAST_FREQUENT).checkpoint())
    # The number of tokens for each power of two tells from which count on they are few enough.
    least, total = LEAST_FREQUENT, 0
    for power, tokens in sorted(counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect(), reverse=True):
        total += tokens
        if total > FREQUENT_TOKENS:
            least = 2 ** (power + 1)
            break
    return np.sort(counts.where(F.col("n") >= least).select("token").toArrow()["token"].to_numpy().astype(np.uint64))


def signatures(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """What a set is indexed by, and how many of these are single tokens: they come first and are odd, pairs are even."""
    often = member_of(tokens, frequent)
    rare = tokens[~often]
    own = len(tokens) - -(-PERCENT * len(tokens) // 100) + 1  # one more than a similar set can lack
    single = rare[:own] | np.uint64(1)
    if len(rare) >= own:
        return single, own
    common = tokens[often][: len(tokens) // 2 + 2]
    pairs = mix(common[:-1] * FACTORS[2] + common[1:] * FACTORS[3]) & ~np.uint64(1)
    return np.concatenate([single, pairs]), len(single)


def sketch(tokens: np.ndarray) -> bytes:
    """A bit for each token, by its lowest hash bits; the number of bits is a power of two, at least twice that of tokens."""
    bits = np.zeros(max(64, 1 << (2 * len(tokens)).bit_length()), bool)
    bits[tokens & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def may_link(sizes: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """Which sets may be similar to another one: each bit that only one of two sets has stands for a token that the other lacks."""
    width = min(map(len, sketches))
    folded = np.stack([np.bitwise_or.reduce(np.frombuffer(s, np.uint8).reshape(-1, width)) for s in sketches])
    both = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, width, 512):
        bits = np.unpackbits(folded[:, start : start + 512], axis=1).astype(np.float32)
        both += bits @ bits.T
    most = sizes[:, None] - (both.diagonal()[:, None] - both)
    most = np.minimum(most, most.T)
    near = 100 * most >= PERCENT * (sizes[:, None] + sizes[None, :] - most)
    np.fill_diagonal(near, False)
    return near.any(axis=1)


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that it is connected with by similar sets, itself included."""
    sizes = np.array([len(s) for s in sets])
    names, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    often = np.bincount(column) > 1  # a token of one set only is shared with none
    place = np.cumsum(often) - 1
    row, column = row[often[column]], place[column[often[column]]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    by = np.argsort(column, kind="stable")
    row, column = row[by], column[by]
    for start in range(0, int(often.sum()), 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[part], column[part] - start] = 1
        shared += has @ has.T
    near = 100 * shared >= PERCENT * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(near, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(near, label[None, :], len(sets)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def candidate_groups(indexed: DataFrame, sets: DataFrame) -> DataFrame:
    """hub and set: sets that may have a similar one under the same hub.

    Sets that share a signature gather under the one of them with the fewest lone
    tokens: those before the first one by which a set meets another.  No similar
    set has them, as the first token that two similar sets share is indexed for
    both.  A token after it may stand beyond the indexed ones of a similar set.
    Lone tokens limit the similarity that a set can reach; sets that can't reach
    the threshold are left out.
    """
    together = Window.partitionBy("signature")
    shared = (indexed.withColumn("least", F.min("set").over(together)).withColumn("most", F.max("set").over(together))
              .where("least <> most").select("signature", "set", "place").checkpoint())
    met = shared.where("signature % 2 <> 0").groupBy("set").agg(F.min("place").cast("long").alias("met"))
    sizes = sets.join(met, "set", "left").select("set", "size", F.coalesce("met", "singles").alias("lone"))
    # Similar sets differ in size by less than a third, so they lie in the same size class or in neighbouring ones.
    home = F.floor(F.log(F.col("size").cast("double")) / float(np.log(100 / PERCENT)) + 1e-9)
    alike = Window.partitionBy("signature", "class")
    gathered = (shared.join(sizes, "set").withColumn("class", F.explode(F.array(home, home + 1)))
                .withColumn("hub", F.min(F.struct("lone", "set")).over(alike)).withColumn("last", F.max("set").over(alike)).withColumn("first", F.min("set").over(alike)))
    return (gathered.where("first <> last").where(f"100 * (size - lone) >= {PERCENT} * (size + hub.lone)")
            .select(F.col("hub.set").alias("hub"), "set").distinct())


def linked_rows(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, size and component for each row; the component is null for a text without words.

    Sets link from a Jaccard similarity of 0.75 on.  Equal sets are compared once
    for all their documents.
    """
    texts = documents.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    frequent = frequent_tokens(texts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            rows = [(len(s), set_id(s), signatures(s, frequent)[1], sketch(s)) for s in shingle_sets(batch.column(1), hasher)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *[pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                              pa.array([r[3] for r in rows], pa.binary())], names=["doc_id", "text_hash", "size", "set", "singles", "sketch"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = SpanHasher(), set()
        for batch in batches:
            names, keys, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
            for tokens in shingle_sets(batch.column(0), hasher):
                name = set_id(tokens)
                if name >= 0 and name not in seen:  # copies within a task are indexed once
                    seen.add(name)
                    own = signatures(tokens, frequent)[0]
                    names.append(np.full(len(own), name, np.int64))
                    keys.append(own.astype(np.int64))
                    places.append(np.arange(len(own), dtype=np.int32))
            if len(seen) > 1_000_000:
                seen.clear()
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, names, places)], names=["signature", "set", "place"])

    members = texts.mapInArrow(describe, "doc_id long, text_hash long, size long, set long, singles long, sketch binary").checkpoint()
    first_id = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id")
    sets = (members.where("set >= 0").groupBy("set").agg(*[F.first(c).alias(c) for c in ("size", "singles", "sketch")], F.min(F.struct(first_id, "text_hash")).alias("at"))
            .checkpoint())
    groups = candidate_groups(texts.select("text").mapInArrow(index, "signature long, set long, place int"), sets).checkpoint()

    # Large groups are cut into blocks, and every two blocks are compared in a task of their own.
    sizes = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = (groups.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set")
             .join(sets.select("set", "at.*", "size", "sketch"), "set"))

    def narrow(table: pa.Table) -> pa.Table:
        near = may_link(table["size"].to_numpy(), table["sketch"].to_pylist())
        return table.drop_columns(["size", "sketch"]).filter(pa.array(near))

    likely = dealt.groupBy("hub", "low", "high").applyInArrow(narrow, "set long, hub long, low int, high int, id long, text_hash long")
    compared = likely.join(texts.select(first_id, "text_hash", "text"), ["id", "text_hash"]).select("hub", "low", "high", "set", "text")

    def link(table: pa.Table) -> pa.Table:
        own: dict[int, np.ndarray] = {}
        for tokens in shingle_sets(table["text"], SpanHasher()):
            own[set_id(tokens)] = tokens
        names = np.array(list(own), np.int64)
        first = linked_sets(list(own.values()))
        apart = first != np.arange(len(names))
        return pa.table({"a": names[apart], "b": names[first[apart]]})

    edges = compared.groupBy("hub", "low", "high").applyInArrow(link, "a long, b long")
    components = connected_components(edges)
    return (members.drop("sketch").join(components.withColumnRenamed("node", "set"), "set", "left")
            .select("doc_id", "text_hash", "size", F.when(F.col("set") >= 0, F.coalesce("component", "set")).alias("component")).checkpoint())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) for each row.

    Documents without words link with nothing.  A null doc_id counts last: its
    component is null only without another id.
    """
    rows = linked_rows(documents)
    smallest = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(smallest, "component", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("component").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: of each group the one with the smallest doc_id stays.

    A null doc_id counts last.  Rows are told apart by doc_id and text, and of
    equal ones a single row stays.  Documents without words are in no group.
    """
    rows = linked_rows(documents).where("component IS NOT NULL")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    groups = rows.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    listed = (rows.groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("copies")).join(groups, "component")
              .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "copies", place.eqNullSafe(F.col("first")).alias("stays"))
              .where("NOT stays OR copies > 1").checkpoint())
    same = documents["doc_id"].eqNullSafe(listed["_id"]) & (F.xxhash64(documents["text"]) == listed["_hash"])
    kept = documents.join(listed, same, "left_anti")
    repeated = listed.where("stays")
    if repeated.isEmpty():
        return kept
    single = documents.join(repeated, same, "left_semi").withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash"])
    return kept.unionByName(single.drop("_hash"))
