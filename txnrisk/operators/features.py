"""Feature preparation: imputation medians, category indexes, vector layout.

The fitted state is learned with distributed aggregates and only the state
itself (one median per numeric column and the category dictionary of each
text column, which is the one-hot layout) reaches the driver.  It is then
expressed as Spark ML stages that transform batch and streaming DataFrames alike:

1. a :class:`ColumnFiller` gathering the numerics in one vector, NULL and NaN
   filled with their medians, and casting category columns to text,
2. a ``StringIndexerModel`` per text column (frequency order, ties by
   code-point order; NULL and unseen values share index k),
3. one multi-column ``OneHotEncoderModel`` (width k: NULL and unseen values
   become all zeros),
4. a ``VectorAssembler``: numerics in code-point name order, then each
   category block in code-point name order.

Each stage copies every column that a later one needs.  With hundreds of
numerics in one column, the stages take a fraction of the time.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.columns import quote_name, sql_unpivot
from txnrisk.operators.profile import null_counts
from txnrisk.operators.ranking import cumulative_sums
from txnrisk.operators.schema import KEY, LABEL, role_of

SPARSE_THRESHOLD = 0.9
# Rank error of approximate medians: 1 / accuracy of percentile_approx.
APPROX_ACCURACY = 1000
# Share of the rows from which brackets around the exact medians are taken.
SAMPLED_SHARE = 0.05
# Prefix given to category text inside the preprocessing stages.
LABEL_PREFIX = "="


@dataclass
class FeatureState:
    """Everything the preprocessing learned from its fit rows."""

    numeric: list[tuple[str, str, float]] = field(default_factory=list)       # (column, type, median)
    categorical: list[tuple[str, str, list[str]]] = field(default_factory=list)  # (column, type, labels)
    dropped: list[str] = field(default_factory=list)
    key: str = KEY
    label: str = LABEL

    @property
    def input_columns(self) -> list[str]:
        return [c for c, _, _ in self.numeric] + [c for c, _, _ in self.categorical]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(labels) for _, _, labels in self.categorical)

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "categorical": self.categorical, "dropped": self.dropped,
                           "key": self.key, "label": self.label})

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        d = json.loads(text)
        return cls([tuple(x) for x in d["numeric"]], [(c, t, list(l)) for c, t, l in d["categorical"]],
                   d["dropped"], d["key"], d["label"])


def _long(df: DataFrame, columns: list[str], cast: str) -> DataFrame:
    """(column, value) pairs for the given columns, unpivoted inside each task."""
    return df.selectExpr(sql_unpivot(columns, cast))


def _usable(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) of the given columns' values that are neither NULL nor NaN."""
    v = F.col("value")
    return _long(df, columns, "double").filter(v.isNotNull() & ~F.isnan(v))


def _brackets(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """For each column two values that very likely enclose its median, four standard errors away in a sample of rows."""
    grid = [i / 100 for i in range(101)]
    sampled = _usable(df.sample(SAMPLED_SHARE, seed=1), columns).groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", grid, APPROX_ACCURACY).alias("at"))
    found = {}
    for column, n, at in sampled.collect():
        steps = math.ceil(100 * (2 / math.sqrt(n) + 1 / APPROX_ACCURACY))
        if steps < 50:
            found[column] = (at[50 - steps], at[50 + steps])
    return found


def _ranked_medians(df: DataFrame, columns: list[str], brackets: dict[str, tuple[float, float]]) -> dict[str, tuple[int, float]]:
    """(n_used, lower median) of each column whose median lies within its bracket; without a bracket all values are ranked.

    Values outside a bracket are only counted, under the stand-ins -Infinity and Infinity.
    """
    everything = (-math.inf, math.inf)
    # One row per column.
    ends = F.broadcast(df.sparkSession.createDataFrame([(c, *brackets.get(c, everything)) for c in columns], "column string, low double, high double"))
    value, low, high = F.col("value"), F.col("low"), F.col("high")
    counts = (_usable(df, columns).join(ends, "column")
              .select("column", F.when(value < low, -math.inf).when(value > high, math.inf).otherwise(value).alias("value"))
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("w")))
    cum = cumulative_sums(counts, ["column"], "value", ["w"])
    totals = F.broadcast(cum.groupBy("column").agg(F.max("cum_w").alias("n_used")))
    k = F.ceil(F.col("n_used") / 2)
    found = cum.join(totals, "column").filter((F.col("cum_w") - F.col("w") < k) & (F.col("cum_w") >= k))
    medians = {r["column"]: (r["n_used"], r["value"]) for r in found.select("column", "n_used", "value").collect()}
    return {c: (n, m) for c, (n, m) in medians.items() if brackets.get(c, everything)[0] <= m <= brackets.get(c, everything)[1]}


def exact_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, n_used, median): the lower median (the ceil(n/2)-th smallest)
    of each column's values that are neither NULL nor NaN, as a double.

    A sample of the rows brackets each median.  Then all values are counted,
    but only those within the brackets are told apart, shuffled and ranked.
    Columns whose median lies outside are ranked again as a whole, so the
    result is exact whatever the sample.  Columns with no usable value get no row.
    """
    medians = {}
    if columns:
        medians = _ranked_medians(df, columns, _brackets(df, columns))
        rest = [c for c in columns if c not in medians]
        if rest:
            medians |= _ranked_medians(df, rest, {})
    return df.sparkSession.createDataFrame([(c, *found) for c, found in medians.items()], "column string, n_used bigint, median double")


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """(column, median) from mergeable quantile sketches: one of the column's
    values whose rank is within n / accuracy of the lower median."""
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, median double")
    return _usable(df, columns).groupBy("column").agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))


def category_indexes(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, n, idx, width): each non-NULL value's count and index by
    descending count, ties by code-point order; width is the column's number
    of distinct values.  Values compare exactly.  A column's values are ranked
    in ranges, side by side, so no task holds a whole column."""
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, value string, n bigint, idx int, width int")
    counts = (_long(df, columns, "string").filter(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = cumulative_sums(counts.withColumn("one", F.lit(1).cast("bigint")), "column", [F.desc("n"), F.asc("value")], ["one"])
    widths = F.broadcast(ranked.groupBy("column").agg(F.max("cum_one").cast("int").alias("width")))  # one row per column
    return ranked.join(widths, "column").select("column", "value", "n", (F.col("cum_one") - 1).cast("int").alias("idx"), "width")


@dataclass
class FeatureColumns:
    numeric: list[str]
    categorical: list[str]
    dropped: list[str]
    types: dict[str, str]


def feature_columns(fit_rows: DataFrame, score_columns: list[str], key: str = KEY, label: str = LABEL,
                    threshold: float = SPARSE_THRESHOLD) -> FeatureColumns:
    """Feature columns: fit-row columns also present where scoring happens,
    except key and label, without those more than ``threshold`` NULL in the
    fit rows.  One aggregation pass."""
    present = set(score_columns)
    types = {f.name: f.dataType for f in fit_rows.schema.fields}
    cands = [c for c in fit_rows.columns if c in present and c not in (key, label)]
    ratios = {r["column"]: r["null_ratio"] for r in null_counts(fit_rows, cands).collect()}
    dropped = sorted(c for c in cands if ratios.get(c) is not None and ratios[c] > threshold)
    kept = sorted(c for c in cands if c not in dropped)
    numeric = [c for c in kept if role_of(types[c], c, key, label) == "numeric"]
    categorical = [c for c in kept if role_of(types[c], c, key, label) == "categorical"]
    return FeatureColumns(numeric, categorical, dropped, {c: types[c].simpleString() for c in kept})


def fit_state(fit_rows: DataFrame, score_columns: list[str], key: str = KEY, label: str = LABEL,
              exact: bool = True, threshold: float = SPARSE_THRESHOLD) -> FeatureState:
    """Learn dropped columns, medians and category indexes from ``fit_rows``."""
    cols = feature_columns(fit_rows, score_columns, key, label, threshold)
    if exact:
        med = {r["column"]: r["median"] for r in exact_medians(fit_rows, cols.numeric).collect()}
    else:
        med = {r["column"]: r["median"] for r in approx_medians(fit_rows, cols.numeric).collect()}
    labels: dict[str, list[tuple[int, str]]] = {}
    for r in category_indexes(fit_rows, cols.categorical).select("column", "value", "idx").collect():
        labels.setdefault(r["column"], []).append((r["idx"], r["value"]))
    # Columns with no usable fit value carry no information and are left out.
    numeric = [(c, cols.types[c], float(med[c])) for c in cols.numeric if c in med]
    categorical = [(c, cols.types[c], [v for _, v in sorted(labels[c])]) for c in cols.categorical if c in labels]
    unusable = [c for c in cols.numeric if c not in med] + [c for c in cols.categorical if c not in labels]
    return FeatureState(numeric, categorical, sorted(cols.dropped + unusable), key, label)


def _double_literal(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


class ColumnFiller(Transformer):
    """Adds the filled numerics as the vector ``__n``, if there are any, and each text column ``i`` as ``__c<i>``."""

    def __init__(self, state: FeatureState) -> None:
        super().__init__()
        filled = []
        for c, _, m in state.numeric:
            lit = _double_literal(m)
            filled.append(f"coalesce(nanvl(CAST({quote_name(c)} AS DOUBLE), {lit}), {lit})")
        self.numerics = f"array({', '.join(filled)})"
        self.width = len(filled)
        # A one-to-one prefix keeps every category name non-empty for the
        # encoder's attribute metadata; NULL stays NULL.
        self.texts = [f"concat('{LABEL_PREFIX}', CAST({quote_name(c)} AS STRING)) AS __c{i}" for i, (c, _, _) in enumerate(state.categorical)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # The declared width spares the assembler a look at the first row.
        vector = [array_to_vector(F.expr(self.numerics)).alias("__n", metadata={"ml_attr": {"num_attrs": self.width}})] if self.width else []
        return dataset.select("*", *vector, *map(F.expr, self.texts))


def preprocessor(state: FeatureState, spark) -> PipelineModel:
    """The fitted preprocessing as a PipelineModel (see module doc)."""
    stages = [ColumnFiller(state)]
    ohe_out = []
    if state.categorical:
        cin = [f"__c{i}" for i in range(len(state.categorical))]
        xout = [f"__x{i}" for i in range(len(state.categorical))]
        ohe_out = [f"__h{i}" for i in range(len(state.categorical))]
        # One single-column indexer per text column: a multi-column model built
        # from label lists pads its metadata, which the encoder cannot read.
        indexers = [StringIndexerModel.from_labels([LABEL_PREFIX + v for v in labels], inputCol=ci, outputCol=xo,
                                                   handleInvalid="keep")
                    for (_, _, labels), ci, xo in zip(state.categorical, cin, xout)]
        empty = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in cin]))
        for ix in indexers:
            empty = ix.transform(empty)
        encoder = OneHotEncoder(inputCols=xout, outputCols=ohe_out, dropLast=True).fit(empty)
        stages += indexers + [encoder]
    assembler = VectorAssembler(inputCols=["__n"] * bool(state.numeric) + ohe_out, outputCol="features")
    stages.append(assembler)
    return PipelineModel(stages)


def layout(state: FeatureState) -> list[tuple[int, str, str | None]]:
    """(position, column, category) for each slot of the assembled vector."""
    out = [(i, c, None) for i, (c, _, _) in enumerate(state.numeric)]
    pos = len(out)
    for c, _, labels in state.categorical:
        for v in labels:
            out.append((pos, c, v))
            pos += 1
    return out


def state_frames(state: FeatureState, spark) -> tuple[DataFrame, DataFrame]:
    """The state as small DataFrames: numeric (column, median) and categories
    (column, value, idx, width)."""
    num = spark.createDataFrame([(c, m) for c, _, m in state.numeric], "column string, median double")
    cat = spark.createDataFrame([(c, v, i, len(labels)) for c, _, labels in state.categorical
                                 for i, v in enumerate(labels)], "column string, value string, idx int, width int")
    return num, cat


# Largest category dictionary, in bytes, that is broadcast to every task.
MAX_BROADCAST_BYTES = 256 << 20
# What an entry takes in the broadcast table beside its text: index, row header and hash slot.
ENTRY_BYTES = 64


def encode_categories(rows: DataFrame, categories: DataFrame, columns: list[str], key: str = KEY) -> DataFrame:
    """One row per input row and categorical column: the value, its index
    (k when NULL or unseen), its one-hot slot (NULL when all zeros) and k.

    ``categories`` is (column, value, idx, width): the one-hot layout, which
    the model holds anyway.  It is broadcast when its measured size is within
    ``MAX_BROADCAST_BYTES``, so hot values such as a flag's 'T' or the many
    NULLs never gather in one shuffle partition; beyond that a shuffle join is
    used, whose large partitions adaptive execution splits.  Widths (one row per column) are always broadcast.
    """
    long = rows.selectExpr(quote_name(key), sql_unpivot(columns, "string"))
    cats = categories.select("column", "value", "idx")
    widths = categories.groupBy("column").agg(F.max("width").alias("width"))
    size = categories.agg(F.sum(F.octet_length("column") + F.octet_length("value") + ENTRY_BYTES)).first()[0] or 0
    small = size <= MAX_BROADCAST_BYTES
    j = (long.join(F.broadcast(cats) if small else cats, ["column", "value"], "left")
         .join(F.broadcast(widths), "column", "left"))
    k = F.coalesce(F.col("width"), F.lit(0))
    idx = F.coalesce(F.col("idx"), k)
    return j.select(key, "column", "value", idx.cast("int").alias("category_index"),
                    F.when(idx < k, idx).cast("int").alias("hot_slot"), k.cast("int").alias("width"))
