"""Language identification by known words first, then by ever shorter character n-grams.

A word seen in training counts with its log frequency in each language.  A word
never seen is scored by its character n-grams of the greatest length of which
any is known, else of the next shorter length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text_bytes import member_of, mix

WORD = re.compile(r"[^\W\d_]+")
GRAM_SIZES = (5, 4, 3, 2, 1)
MEMORY = 500_000


FACTORS = np.random.default_rng(19).integers(0, 2**63, max(GRAM_SIZES) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def letter_words(text: str) -> list[str]:
    """Runs of letters.  The pattern also takes numbers such as fractions and superscripts for letters; words with one are divided there."""
    words = WORD.findall(text)
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def grams(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each character n-gram of the words, and the word it is from; from two characters on, ends count as characters."""
    text = "".join(words) if size == 1 else "".join(f"<{w}>" for w in words)
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 * (size > 1) for w in words])
    count = max(0, len(chars) - size + 1)
    codes = mix(sum((chars[i : i + count] * FACTORS[i] for i in range(size)), np.zeros(count, np.uint64)))
    whole = word[:count] == word[size - 1 :]
    return codes[whole], word[:count][whole]


class LanguageModel:
    """Log frequencies per language of words and of character n-grams, each row with mean 0."""

    def __init__(self, labelled: Iterator[tuple[str, str]], min_count: int = 3) -> None:
        counts: dict[str, Counter] = {}
        for text, lang in labelled:
            counts.setdefault(lang, Counter()).update(letter_words(text.lower()))
        self.langs = sorted(counts)
        known = sorted({w for own in counts.values() for w in own})
        seen = np.array([[counts[lang][w] for lang in self.langs] for w in known], np.float64).reshape(len(known), len(self.langs))
        often = seen.sum(axis=1) >= min_count
        self.words = {w: i for i, w in enumerate(w for w, kept in zip(known, often, strict=True) if kept)}
        self.word_rows = self._logs(seen[often])
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in GRAM_SIZES:
            codes, word = grams(known, size)
            names, at = np.unique(codes, return_inverse=True)
            sums = np.column_stack([np.bincount(at, seen[word, k], len(names)) for k in range(len(self.langs))]) if self.langs else np.zeros((0, 0))
            often = sums.sum(axis=1) >= min_count
            self.tables[size] = names[often], self._logs(sums[often])

    @staticmethod
    def _logs(counts: np.ndarray) -> np.ndarray:
        logs = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts) + 1))
        return (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32) if counts.size else counts.astype(np.float32)

    def score_words(self, words: list[str]) -> np.ndarray:
        """One row of scores for each word: its own if known, else the mean of its longest known n-grams."""
        out = np.zeros((len(words), len(self.langs)), np.float32)
        places = [self.words.get(w, -1) for w in words]
        known = np.array(places) >= 0
        out[known] = self.word_rows[np.array(places)[known]]
        left = np.flatnonzero(~known)
        for size in GRAM_SIZES:
            if not len(left):
                break
            names, rows = self.tables[size]
            codes, word = grams([words[i] for i in left], size)
            hit = member_of(codes, names)
            row, word = rows[np.searchsorted(names, codes[hit])], word[hit]
            found = np.bincount(word, minlength=len(left))
            for k in range(len(self.langs)):
                out[left, k] = np.bincount(word, row[:, k], len(left)) / np.maximum(found, 1)
            left = left[found == 0]
        return out

    def predict_all(self, texts: list[str | None], memory: "WordMemory") -> list[tuple[str, float]]:
        """Most likely language and its share of the probability for each text, ``und`` and 0 without letters."""
        found = [letter_words((text or "").lower()) for text in texts]
        memory.learn(self, {w for own in found for w in own})
        out = []
        for own in found:
            if not own or not self.langs:
                out.append(("und", 0.0))
                continue
            total = memory.rows[[memory.place[w] for w in own]].sum(axis=0, dtype=np.float64)
            odds = np.exp(total - total.max())
            out.append((self.langs[int(odds.argmax())], float(odds.max() / odds.sum())))
        return out


class WordMemory:
    """Scores of the words that a task has met."""

    def __init__(self) -> None:
        self.place: dict[str, int] = {}
        self.rows = np.zeros((0, 0), np.float32)

    def learn(self, model: LanguageModel, words: set[str]) -> None:
        if len(self.place) > MEMORY:
            self.place = {}
        new = sorted(words - self.place.keys())
        if new:
            scores = model.score_words(new)
            self.rows = np.vstack([self.rows, scores]) if self.place else scores
            self.place.update(zip(new, range(len(self.rows) - len(new), len(self.rows)), strict=True))


def fit_language_model(labelled: DataFrame, max_documents: int = 4000) -> LanguageModel:
    """Learn from text and lang, at most ``max_documents`` whole documents of each language.

    They are drawn by a hash of the text, so equal input gives the same model.
    Rows with a null text or lang are left out.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 0.9 * max_documents / n)]) if sizes else None
    sample = usable.where(draw <= shares[F.col("lang")]) if sizes else usable
    return LanguageModel((r.text, r.lang) for r in sample.toLocalIterator())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to doc_id; one row for each row, in one pass without a shuffle.

    Null, empty and letterless texts are ``und`` with score 0.  On a tie the
    language first in alphabetical order wins.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory()
        for batch in batches:
            texts = batch.column(1)
            found = [x for start in range(0, len(texts), 500) for x in model.predict_all(texts.slice(start, 500).to_pylist(), memory)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
