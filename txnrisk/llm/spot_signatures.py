"""Document fingerprints from chains of content words that follow common words.

A common word is an anchor; it and the next two words that are not common make
one signature.  A fingerprint is the set of a text's signatures, so it depends
on the running text and hardly on headings, menus and lists.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text_bytes import LOWER, NO_WORD, SpanHasher, member_of, mix, slices, words

# Common words of English, German, French and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "auf das dem den der des die ein eine ist mit nicht und von zu "
           "au dans du elle en et la le les ou par pour que qui sur un une "
           "con de del el es las los no para por se su una y").split()
CHAIN = 2
FACTORS = np.random.default_rng(11).integers(0, 2**63, CHAIN + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted 32-bit signatures of each text.

    The start of a text is an anchor too, so any text with a word has a
    signature.  At the end of a text a chain may be shorter.  Null, empty and
    wordless texts have none.
    """
    hasher = SpanHasher()
    data = np.frombuffer(" ".join(ANCHORS).encode(), np.uint8)
    hasher.load(data)
    starts, ends, _ = words(data, np.array([0, len(data)]), NO_WORD)
    anchors = np.sort(hasher.spans(starts, ends))
    for _, data, offsets in slices(texts):
        data = LOWER[data]
        hasher.load(data)
        starts, ends, bounds = words(data, offsets, NO_WORD)
        hashes = hasher.spans(starts, ends)
        common = member_of(hashes, anchors)
        content = np.flatnonzero(~common)
        own = np.concatenate([hashes[content], np.zeros(CHAIN, np.uint64)])
        filled = bounds[:-1][np.diff(bounds) > 0]
        anchor = np.concatenate([np.flatnonzero(common), filled])
        value = np.concatenate([hashes[common], np.zeros(len(filled), np.uint64)]) * FACTORS[0]
        row = np.searchsorted(bounds, anchor, "right") - 1
        after = np.searchsorted(content, anchor)
        limit = np.searchsorted(content, bounds)[row + 1] if len(row) else after
        for i in range(CHAIN):
            value = value + np.where(after + i < limit, own[np.minimum(after + i, len(own) - 1)], 0) * FACTORS[i + 1]
        value = mix(value).astype(np.uint32)
        by = np.argsort(row, kind="stable")
        value, cuts = value[by], np.searchsorted(row[by], np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            yield np.unique(value[cuts[i] : cuts[i + 1]])


def encode(signatures: np.ndarray) -> str:
    return b64encode(signatures.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sets, or 0 as soon as their sizes exclude ``least``.  Two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = int(member_of(a, b).sum())
    found = shared / (len(a) + len(b) - shared)
    return found if found >= least else 0.0


def with_next(documents: DataFrame) -> DataFrame:
    """The documents dealt out and sorted by descending doc_id, each partition followed by the row that comes next.

    Such an extra row has tail = true.  The last document is followed by the
    first.  Null ids come last; equal ids are ordered by their text.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("place")).withColumn("position", F.col("place").cast("double"))
    cuts = rows.agg(F.percentile_approx("position", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0] or []
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="position", outputCol="bucket").transform(rows).withColumn("bucket", F.col("bucket").cast("int"))
    heads = sorted(rows.groupBy("bucket").agg(F.max("place")).collect())  # one row for each partition
    # The first document of a partition also ends the one above it.
    above = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    tails = F.broadcast(spark.createDataFrame(above, "place long, above int"))
    places = F.array_compact(F.array(F.struct("bucket", F.lit(False).alias("tail")), F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("bucket"), F.lit(True).alias("tail")))))
    return (rows.join(tails, "place", "left").select("doc_id", "text", "place", F.explode(places).alias("to"))
            .select("doc_id", "text", "place", "to.*").repartitionById(len(splits) - 1, F.col("bucket"))
            .sortWithinPartitions("tail", F.desc("place"), "text").select("doc_id", "text", "tail"))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, in which the next document's start replaces the last third.

    One row for each row: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.  Null texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, str]] = []

        def result() -> pa.RecordBatch:
            texts = [text for _, text in held]
            edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in zip(texts, texts[1:], strict=False)]
            plain, changed = list(signature_sets(pa.array(texts, pa.large_string()))), list(signature_sets(pa.array(edited, pa.large_string())))
            return pa.RecordBatch.from_arrays([
                pa.array([i for i, _ in held[:-1]], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([encode(x) for x in plain[:-1]], pa.string()), pa.array([encode(x) for x in changed], pa.string()),
                pa.array([likeness(a, b) for a, b in zip(plain, changed, strict=False)], pa.float64()),
                pa.array([likeness(a, b) for a, b in zip(plain, plain[1:], strict=False)], pa.float64())],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

        ended = False
        for batch in batches:
            for doc_id, text, tail in zip(*batch.columns, strict=True):
                if ended:
                    break
                held.append((doc_id.as_py(), text.as_py() or ""))
                ended = tail.as_py()
                if len(held) > 500 or ended:
                    if len(held) > 1:
                        yield result()
                    held = held[-1:]

    return with_next(documents).mapInArrow(run, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"))


def similar_documents(documents: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs doc_id, other_id whose fingerprints have a Jaccard similarity of ``least`` or more.

    Of documents with equal fingerprints only the one with the smallest id is compared.
    Documents meet by a rare shared signature and only within neighbouring set
    lengths; the exact comparison stops where sizes exclude a match.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(signature_sets(batch.column(1)))
            # Any two sets as similar as that share one of these first signatures.
            first = [x[: len(x) - int(np.ceil(least * len(x))) + 1].astype(np.int64) for x in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([encode(x) for x in sets]), pa.array([len(x) for x in sets], pa.int32()), pa.array(first, pa.list_(pa.int64()))],
                                             names=["doc_id", "fingerprint", "size", "first"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [likeness(decode(a), decode(b), least) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], names=["doc_id", "other_id", "similarity"])

    signed = documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint string, size int, first array<long>").where("size > 0")
    signed = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("first").alias("first"))
    # Sizes within one length class differ by the factor 1 / least at most, so matches lie in the same or the next class.
    length = F.floor(F.log(F.col("size").cast("double")) / float(np.log(1 / least)))
    rows = signed.withColumn("length", length)
    left = rows.select("doc_id", "fingerprint", "size", F.explode("first").alias("signature"), "length")
    right = (rows.select(F.col("doc_id").alias("other_id"), F.col("fingerprint").alias("other"), F.col("size").alias("other_size"), F.explode("first").alias("signature"), F.col("length").alias("other_length"))
             .withColumn("length", F.explode(F.array(F.col("other_length"), F.col("other_length") - 1))))
    pairs = (left.join(right, ["signature", "length"])
             .where((F.col("size") < F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("doc_id") < F.col("other_id"))))
             .where(F.col("size") >= least * F.col("other_size")).select("doc_id", "other_id", "fingerprint", "other").dropDuplicates(["doc_id", "other_id"]))
    return pairs.mapInArrow(compare, "doc_id long, other_id long, similarity double").where("similarity > 0")
