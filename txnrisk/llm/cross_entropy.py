"""Score documents by how much better a model of wanted text predicts them than a model of all text.

Both models are word-pair models over all words, with the same smoothing.
A document's score is the mean over its words of the difference between the two
losses.  The pair counts grow with the documents, so they stay distributed: the
pairs of each document are shuffled once, and each pair is counted where its
rows meet.  Pairs of two FREQUENT words would be hot keys there.  As their number
is bounded, they are counted beforehand and every task scores them in place.
The most frequent words have numbers, and every task holds their counts.  Pairs
with any other word meet under that word's hash, where it is counted as well, so
the number of words isn't bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.text_bytes import LOWER, NO_WORD, SpanHasher, member_of, slices, words

# Number of words that every task holds the counts of; two word numbers fit into 32 bits.
NUMBERED = (1 << 16) - 2
# Word numbers follow frequency; pairs of two numbers below this are counted in one table.
FREQUENT = 1 << 10
# Word numbers of a document's start and of all words without a number.
START, OTHER = 0, 1
# In the table of word counts, the keys of the number of documents with words and of the number of all words.
DOCUMENTS, TOTAL = 0, 1
SMOOTHING = 4.0
# Bytes of text that a task takes at a time, to count words and to tell pairs apart; its arrays take many times as much.
COUNT_BYTES = 1 << 20
PAIR_BYTES = 1 << 18


def hashed_words(texts: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first row of each run of texts, the hashes of the run's lower-cased words and each text's first word."""
    hasher = SpanHasher()
    for first, data, offsets in slices(texts, limit):
        data = LOWER[data]
        hasher.load(data)
        starts, ends, bounds = words(data, offsets, NO_WORD)
        yield first, hasher.spans(starts, ends), bounds


def flags(column: pa.Array) -> np.ndarray:
    return np.array(column.fill_null(False).to_pylist(), bool)


def count_words(documents: DataFrame) -> DataFrame:
    """word, wanted, every: how often each hashed word occurs in wanted and in all documents, with the two totals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = flags(batch.column(1))
            for first, keys, bounds in hashed_words(batch.column(0), COUNT_BYTES):
                sizes, good = np.diff(bounds), wanted[first : first + len(bounds) - 1]
                names, at = np.unique(keys, return_inverse=True)
                every = np.bincount(at, minlength=len(names))
                chosen = np.bincount(at[np.repeat(good, sizes)], minlength=len(names))
                names = np.concatenate([np.array([DOCUMENTS, TOTAL], np.uint64), names]).view(np.int64)
                every = np.concatenate([[(sizes > 0).sum(), sizes.sum()], every])
                chosen = np.concatenate([[(sizes[good] > 0).sum(), sizes[good].sum()], chosen])
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(chosen), pa.array(every)], names=["word", "wanted", "every"])

    return (documents.select("text", "wanted").mapInArrow(run, "word long, wanted long, every long")
            .groupBy("word").agg(F.sum("wanted").alias("wanted"), F.sum("every").alias("every")))


@dataclass
class Vocabulary:
    """The most frequent words as sorted hashes with their numbers; by number, counts and chances in wanted and in all documents.

    A chance is (count + 1) / total, where total includes one for each word.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    chances: np.ndarray
    total: np.ndarray
    frequent: int

    def pairs(self, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each word its number in the lower 16 bits, above it that of the word before."""
        ids = np.full(len(keys), OTHER, np.uint32)
        known = member_of(keys, self.hashes)
        ids[known] = self.numbers[np.searchsorted(self.hashes, keys[known])]
        before = np.zeros_like(ids)
        before[1:] = ids[:-1]
        before[bounds[:-1][np.diff(bounds) > 0]] = START
        return (before << np.uint32(16)) | ids

    def frequent_place(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are of two frequent words, and the places of those in the table of such pairs."""
        before, word = pairs >> np.uint32(16), pairs & np.uint32(0xFFFF)
        both = (before < self.frequent) & (word < self.frequent) & (before != OTHER) & (word != OTHER)
        return both, before[both].astype(np.int64) * self.frequent + word[both]


def choose_vocabulary(counts: DataFrame, frequent: int, numbered: int) -> Vocabulary:
    """Numbers for the most frequent words; the total is that of all words."""
    counts = counts.checkpoint()
    totals = F.col("word").isin(DOCUMENTS, TOTAL)
    top = counts.orderBy(totals.desc(), F.when(totals, F.col("word")), F.desc("every"), "word").limit(numbered + 2).toArrow()
    both = np.column_stack([top["wanted"].to_numpy(), top["every"].to_numpy()]).astype(np.float64)
    hashes = top["word"].to_numpy().view(np.uint64)[2:]
    # The two totals come first, in the places of the start and of words without a number.
    total = (both[TOTAL] if len(both) else np.zeros(2)) + max(1, counts.count())
    both[OTHER : OTHER + 1] = 0
    by = np.argsort(hashes)
    return Vocabulary(hashes[by], (by + 2).astype(np.uint32), both, (both + 1) / total, total, frequent)


def count_frequent_pairs(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Counts in wanted and in all documents of each pair of two frequent words: a table of frequent * frequent rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, vocabulary.frequent**2), np.int64)
        for batch in batches:
            wanted = flags(batch.column(1))
            for first, keys, bounds in hashed_words(batch.column(0), COUNT_BYTES):
                both, at = vocabulary.frequent_place(vocabulary.pairs(keys, bounds))
                good = np.repeat(wanted[first : first + len(bounds) - 1], np.diff(bounds))[both]
                np.add.at(sums[0], at[good], 1)
                np.add.at(sums[1], at, 1)
        used = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[0, used]), pa.array(sums[1, used])], names=["place", "wanted", "every"])

    totals = (documents.select("text", "wanted").mapInArrow(run, "place long, wanted long, every long")
              .groupBy("place").agg(F.sum("wanted").alias("wanted"), F.sum("every").alias("every"))).toArrow()
    out = np.zeros((vocabulary.frequent**2, 2))
    out[totals["place"].to_numpy()] = np.column_stack([totals["wanted"].to_numpy(), totals["every"].to_numpy()])
    return out


def chance(count, before, prior, own):
    """Smoothed chance of a word after another, without a document's own pairs; takes columns or arrays."""
    return (count - own + SMOOTHING * prior) / (before - own + SMOOTHING)


def document_pairs(documents: DataFrame, vocabulary: Vocabulary, frequent: np.ndarray) -> DataFrame:
    """doc_id, chosen, key, pair, side, n, n_tokens, part: how often each rarer pair occurs in each document.

    A pair of numbered words has both numbers as its key.  Any other pair has the
    hash of its word without a number, and as pair the other word.  ``side`` tells
    which words of the pair the key stands for: 0 both, 1 the second, 2 the first.
    If neither has a number, side 3 has the second one's hash and side 4, for what
    depends on the first one only, the first one's.

    One more row for each document has n = 0, its number of words and the sum over
    its frequent pairs.  Its key only spreads such rows over the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = flags(batch.column(2))
            for first, keys, bounds in hashed_words(batch.column(1), PAIR_BYTES):
                sizes = np.diff(bounds)
                rows = np.arange(len(sizes))
                numbers = vocabulary.pairs(keys, bounds)
                row_of = np.repeat(rows, sizes)
                before, word = numbers >> np.uint32(16), numbers & np.uint32(0xFFFF)
                known = (before != OTHER) & (word != OTHER)
                found, n = np.unique((row_of[known].astype(np.uint64) << np.uint64(32)) | numbers[known], return_counts=True)
                row, pairs = (found >> np.uint64(32)).astype(np.int64), found.astype(np.uint32)
                both, at = vocabulary.frequent_place(pairs)
                start, end, own = at // vocabulary.frequent, at % vocabulary.frequent, n[both]
                logs = [np.log(chance(frequent[at, k], vocabulary.counts[start, k], vocabulary.chances[end, k], out))
                        for k, out in enumerate((own * wanted[first + row[both]], own))]
                part = np.bincount(row[both], own * (logs[0] - logs[1]), len(sizes))
                # Each pair with a word without a number, once for each document.
                place = np.flatnonzero(~known)
                left = np.where(before[place] == OTHER, keys[place - 1], before[place].astype(np.uint64))
                right = np.where(word[place] == OTHER, keys[place], word[place].astype(np.uint64))
                by = np.lexsort((right, left, row_of[place]))
                place, left, right = place[by], left[by], right[by]
                new = np.ones(len(place), bool)
                new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1]) | (row_of[place[1:]] != row_of[place[:-1]])
                times = np.diff([*np.flatnonzero(new), len(place)])
                place, left, right = place[new], left[new], right[new]
                second, neither = word[place] == OTHER, (word[place] == OTHER) & (before[place] == OTHER)
                side = np.where(neither, 3, np.where(second, 1, 2))
                rare, zeros = int((~both).sum()), np.zeros(len(rows), np.int64)
                spread = ((rows + first) * 2654435761).astype(np.uint32)
                at_row = pa.array(np.concatenate([row[~both], row_of[place], row_of[place[neither]], rows]) + first)
                others = rare + len(place) + int(neither.sum())
                columns = {"doc_id": batch.column(0).take(at_row), "chosen": pa.array(wanted).take(at_row),
                           "key": np.concatenate([pairs[~both].astype(np.uint64), np.where(second, right, left), left[neither], spread.astype(np.uint64)]).view(np.int64),
                           "pair": np.concatenate([np.zeros(rare, np.uint64), np.where(second, left, right), np.zeros(int(neither.sum()) + len(rows), np.uint64)]).view(np.int64),
                           "side": np.concatenate([np.zeros(rare, np.int64), side, np.full(int(neither.sum()), 4), zeros]).astype(np.int8),
                           "n": np.concatenate([n[~both], times, times[neither], zeros]).astype(np.int32),
                           "n_tokens": np.concatenate([np.zeros(others, np.int64), sizes]), "part": np.concatenate([np.zeros(others), part])}
                yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text", "wanted").mapInArrow(
        run, "doc_id long, chosen boolean, key long, pair long, side byte, n int, n_tokens long, part double")


def score_documents(documents: DataFrame, frequent: int = FREQUENT, numbered: int = NUMBERED) -> DataFrame:
    """doc_id, n_tokens and score for each doc_id: the higher, the more like the wanted documents.

    Takes the columns doc_id, text and wanted; a null in wanted counts as false.
    A document's own pairs are left out of the counts that judge it, so being
    marked as wanted doesn't raise its score.  Null texts and texts without words
    have 0 tokens and score 0.  Rows with the same doc_id, or none, are scored as
    one document.  ``frequent`` sets which pairs are counted beforehand and
    ``numbered`` how many words, NUMBERED at most, every task holds the counts of;
    neither has an effect on the result.
    """
    vocabulary = choose_vocabulary(count_words(documents), frequent, numbered)
    rows = document_pairs(documents, vocabulary, count_frequent_pairs(documents, vocabulary))
    numbers = documents.sparkSession.createDataFrame(pa.table({
        "id": np.arange(len(vocabulary.counts), dtype=np.int64), "wanted_before": vocabulary.counts[:, 0], "every_before": vocabulary.counts[:, 1],
        "wanted_chance": vocabulary.chances[:, 0], "every_chance": vocabulary.chances[:, 1]}))
    before = numbers.select(F.col("id").alias("before"), "wanted_before", "every_before")
    word = numbers.select(F.col("id").alias("word"), "wanted_chance", "every_chance")
    n, side, own = F.col("n"), F.col("side"), F.when(F.col("chosen"), F.col("n")).otherwise(0)
    under, same = Window.partitionBy("key"), Window.partitionBy("key", "pair", "side")
    # Each occurrence of a word ends one pair, so sides 1 and 3 count the word of the key.
    ends = side.isin(1, 3)
    counted = (rows.repartition("key").withColumns({"every_key": F.sum(F.when(ends, n).otherwise(0)).over(under), "wanted_key": F.sum(F.when(ends, own).otherwise(0)).over(under)})
               .withColumns({"every": F.sum(n).over(same), "wanted": F.sum(own).over(same)})
               .withColumns({"before": F.when(side == 0, F.shiftrightunsigned("key", 16)).when(side == 1, F.col("pair")),
                             "word": F.when(side == 0, F.col("key").bitwiseAND(0xFFFF)).when(side == 2, F.col("pair"))})
               # The two joined tables have at most NUMBERED + 2 rows each.
               .join(F.broadcast(before), "before", "left").join(F.broadcast(word), "word", "left"))
    logs = []
    for k, (m, out) in enumerate((("wanted", own), ("every", n))):
        prior = F.when(ends, (F.col(f"{m}_key") + 1) / float(vocabulary.total[k])).otherwise(F.col(f"{m}_chance"))
        start = F.when(side.isin(2, 4), F.col(f"{m}_key")).otherwise(F.col(f"{m}_before"))
        # Of two words without numbers, each row has the half of the quotient that its key can tell.
        logs.append(F.when(side == 3, F.log(F.col(m) - out + SMOOTHING * prior)).when(side == 4, -F.log(start - out + SMOOTHING))
                    .otherwise(F.log(chance(F.col(m), start, prior, out))))
    apart = F.when(n > 0, n * (logs[0] - logs[1])).otherwise(F.col("part"))
    return (counted.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum(apart).alias("sum"))
            .select("doc_id", "n_tokens", (F.col("sum") / F.greatest("n_tokens", F.lit(1))).alias("score")))
