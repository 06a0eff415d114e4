"""Toxicity categories by a chain of linear models.

The categories are predicted one after another.  Each model sees the words of
the document and the probabilities of the earlier categories; for training,
those come from models that had not seen the document (out of fold).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text_bytes import LOWER, NO_WORD, SpanHasher, member_of, slices, words

# Whole words, and their first bytes for languages that inflect or compound.
STEM_BYTES = (4, 5, 6)
FOLDS = 3
MAX_FEATURES = 1500
# A feature unrelated to toxicity has a likelihood ratio (G) above this in one of a thousand cases.
CHANCE = 10.83
# From the narrow to the broad: each category is a condition on the label columns.
CATEGORIES = {"toxic_junk": "toxic = 1 AND quality = 0", "toxic_prose": "toxic = 1 AND quality = 1", "toxic": "toxic = 1"}


def feature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of the distinct words and stems of each text; none for null and empty texts."""
    hasher = SpanHasher()
    for _, data, offsets in slices(texts):
        data = LOWER[data]
        hasher.load(data)
        starts, ends, bounds = words(data, offsets, NO_WORD)
        columns = [hasher.spans(starts, ends)]
        for size in STEM_BYTES:
            columns.append(hasher.spans(starts, np.minimum(starts + size, ends)) + np.uint64(size))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(np.concatenate([x[a:b] for x in columns]))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights of an L2-regularised logistic regression, the last for the constant, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights = ahead = np.zeros(x.shape[1], np.float32)
    # A bound of the curvature by power iteration gives a safe step.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(15):
        v = x.T @ (x @ v)
        norm = float(np.linalg.norm(v)) or 1.0
        v /= norm
    rate = 4 * len(x) / (norm + 4 * penalty * len(x))
    for step in range(steps):
        slope = x.T @ (sigmoid(x @ ahead) - y) / len(x) + penalty * ahead
        new = ahead - np.float32(rate) * slope.astype(np.float32)
        ahead = new + np.float32(step / (step + 3)) * (new - weights)
        weights = new
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ClassifierChain:
    """Linear models for ``categories``, each with the earlier ones' probabilities as further inputs."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, categories: list[str]) -> None:
        self.categories = categories
        self.features, self.models, self.threshold = np.zeros(0, np.uint64), [], 1.1
        last = labels[:, -1] if len(labels) else np.zeros(0)
        if not 0 < last.sum() < len(last):
            return
        self.features = self._choose(sets, last)
        x = self.matrix(sets)
        fold = np.arange(len(x)) % FOLDS
        for k in range(len(categories)):
            y = labels[:, k].astype(np.float32)
            self.models.append(fit_logistic(x, y))
            apart = np.zeros(len(x), np.float32)
            for f in range(FOLDS):
                apart[fold == f] = self._apply(x[fold == f], fit_logistic(x[fold != f], y[fold != f]))
            x = np.hstack([x, apart[:, None]])
        # The threshold with the best F1 score out of fold, in the middle of the gap it lies in.
        by = np.argsort(-apart)
        caught = np.cumsum(last[by])
        best = int((2 * caught / (np.arange(1, len(by) + 1) + last.sum())).argmax())
        self.threshold = float((apart[by][best] + apart[by][min(best + 1, len(by) - 1)]) / 2)

    @staticmethod
    def _choose(sets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
        """The features that tell most about the last category, by their information gain, without those that may do so by chance."""
        names, at = np.unique(np.concatenate(sets), return_inverse=True)
        weight = np.repeat(toxic, [len(s) for s in sets])
        yes, every = np.bincount(at, weight, len(names)), np.bincount(at, minlength=len(names))
        n, share = len(sets), toxic.mean()

        def entropy(p: np.ndarray) -> np.ndarray:
            p = np.clip(p, 1e-9, 1 - 1e-9)
            return -p * np.log(p) - (1 - p) * np.log(1 - p)

        gain = entropy(share) - every / n * entropy(yes / every) - (1 - every / n) * entropy((toxic.sum() - yes) / np.maximum(n - every, 1))
        best = np.argsort(-gain, kind="stable")[:MAX_FEATURES]
        return np.sort(names[best[2 * n * gain[best] > CHANCE]])

    @staticmethod
    def _apply(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return sigmoid(x @ weights[:-1] + weights[-1])

    def matrix(self, sets: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(sets), len(self.features)), np.float32)
        for i, own in enumerate(sets):
            x[i] = member_of(self.features, own)
        return x

    def predict(self, sets: list[np.ndarray]) -> np.ndarray:
        """Probability of each category, one row for each set."""
        if not self.models:
            return np.zeros((len(sets), len(self.categories)))
        x = self.matrix(sets)
        for weights in self.models:
            x = np.hstack([x, self._apply(x, weights)[:, None].astype(np.float32)])
        return x[:, len(self.features) :]


def fit_toxicity_chain(documents: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES, max_documents: int = 4000) -> ClassifierChain:
    """Learn from labelled documents, at most about ``max_documents`` of either value of the last category.

    They are drawn by a hash of their id.  Rows with a null label count as not
    of that category.  Without both kinds of documents nothing is rejected.
    """
    last = F.coalesce(F.expr(list(categories.values())[-1]), F.lit(False))
    known = labels.where("doc_id IS NOT NULL").withColumn("last", last)
    sizes = {r["last"]: r["count"] for r in known.groupBy("last").count().collect()}
    share = F.when(F.col("last"), max_documents / max(1, sizes.get(True, 0))).otherwise(max_documents / max(1, sizes.get(False, 0)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000 < share)
    drawn = drawn.select("doc_id", F.array(*[F.coalesce(F.expr(x), F.lit(False)).cast("float") for x in categories.values()]).alias("labels"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x.tobytes() for x in feature_sets(batch.column(2))], pa.binary())], names=["doc_id", "labels", "features"])

    # The sample is bounded by max_documents, so it can go to every executor.
    rows = (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "labels", "text")
            .mapInArrow(read, "doc_id long, labels array<float>, features binary").toArrow()).sort_by([("doc_id", "ascending"), ("features", "ascending")])
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in rows["features"]]
    return ClassifierChain(sets, np.array(rows["labels"].to_pylist(), np.float32).reshape(len(sets), len(categories)), list(categories))


def judge_toxicity(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """All rows and columns of ``documents`` with a probability for each category and rejected.

    Added columns replace old ones of the same name.  Null and empty texts have
    no words: they get the chain's constant and are kept.
    """
    added = [*chain.categories, "rejected"]
    kept = [c for c in documents.columns if c not in added]
    schema = documents.select(*[f"`{c}`" for c in kept]).schema
    for name in chain.categories:
        schema = schema.add(name, "double")
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = list(feature_sets(part.column(at)))
                odds = chain.predict(sets)
                filled = np.array([len(s) > 0 for s in sets])
                rejected = filled & (odds[:, -1] > chain.threshold)
                yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(odds[:, i], pa.float64()) for i in range(odds.shape[1])], pa.array(rejected)], names=[*kept, *added])

    return documents.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema.add("rejected", "boolean"))
