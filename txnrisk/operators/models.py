"""Classifiers, prediction and the saved scoring bundle.

The three classifiers are stock MLlib estimators with the parameters the
service's model was chosen with.  A :class:`ModelBundle` is the unit that is
saved and served: one ``PipelineModel`` (preprocessing stages followed by the
classifier) plus the feature state and the input field contract.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk import contract
from txnrisk.functions.columns import fraud_flag, positive_probability, quote_name
from txnrisk.operators.features import FeatureState, fit_state, layout, preprocessor
from txnrisk.operators.schema import KEY, LABEL, normalize_names

# Classifier settings: logistic regression with 10 iterations and L2 0.01;
# a 50-tree forest of depth 10; 50 boosting rounds of depth 5, step 0.1.
LOGISTIC = dict(maxIter=10, regParam=0.01, elasticNetParam=0.0, fitIntercept=True, standardization=True)
FOREST = dict(numTrees=50, maxDepth=10, impurity="gini", bootstrap=True, seed=42)
BOOSTED = dict(maxIter=50, maxDepth=5, stepSize=0.1, lossType="logistic", featureSubsetStrategy="all", seed=42)

# Bytes of stored feature vectors that one task of a fit takes; unpacked they may be twenty times as large.
FIT_PART_BYTES = 16 << 20
# Values (rows times vector width) in one file of feature vectors.  Vectors that repeat each other take few bytes, so
# bytes alone do not limit what a task unpacks; it takes four files at most.
FIT_FILE_VALUES = 8 << 20

MODEL_KINDS = ("logistic", "random_forest", "boosted_trees")


def classifier(kind: str, label: str = LABEL, features: str = "features", **params):
    if kind == "logistic":
        return LogisticRegression(featuresCol=features, labelCol=label, **{**LOGISTIC, **params})
    if kind == "random_forest":
        return RandomForestClassifier(featuresCol=features, labelCol=label, **{**FOREST, **params})
    if kind == "boosted_trees":
        return GBTClassifier(featuresCol=features, labelCol=label, **{**BOOSTED, **params})
    raise ValueError(f"unknown model kind {kind!r}")


def train(df: DataFrame, kind: str, label: str = LABEL, **params):
    """Fit one classifier on prepared rows (a ``features`` vector and a 0/1 label)."""
    return classifier(kind, label, **params).fit(df.withColumn(label, F.col(label).cast("double")))


def write_prepared(rows: DataFrame, path: str, partition_by: tuple[str, ...] = (), width: int = 1) -> None:
    """Store prepared rows, with feature vectors of ``width`` values, so that ``read_for_fit`` can divide them."""
    (rows.write.mode("overwrite").option("parquet.block.size", FIT_PART_BYTES)
     .option("maxRecordsPerFile", max(1, FIT_FILE_VALUES // max(1, width))).partitionBy(*partition_by).parquet(path))


def read_for_fit(spark: SparkSession, path: str) -> DataFrame:
    """Stored prepared rows in small parts, as fits keep each part unpacked in memory and pass over it many times.

    The part size is a setting of a session, so the rows come from one of their own.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", FIT_PART_BYTES)
    own.conf.set("spark.sql.files.openCostInBytes", FIT_PART_BYTES // 4)
    return own.read.parquet(path)


def predict(model, df: DataFrame, key: str = KEY) -> DataFrame:
    """(key, fraud_probability, prediction) for prepared rows."""
    out = model.transform(df)
    return out.select(key, positive_probability("probability").alias("fraud_probability"),
                      F.col("prediction").cast("double").alias("prediction"))


class ModelBundle:
    """Preprocessing plus classifier as one PipelineModel, with its feature
    state and the field contract of the inputs it uses."""

    def __init__(self, model: PipelineModel, state: FeatureState, version: str = "", folder: str = ""):
        self.model = model
        self.state = state
        self.version = version  # new with every save
        self.folder = folder  # where the stages are saved

    @property
    def input_columns(self) -> list[str]:
        return self.state.input_columns

    def input_types(self) -> dict[str, str]:
        return {c: t for c, t, _ in self.state.numeric} | {c: t for c, t, _ in self.state.categorical}

    def field_contract(self) -> list[dict]:
        """Names, training types and fill values of every contract field, plus
        any model input outside the contract."""
        types = self.input_types()
        rows = []
        for f in contract.FIELDS:
            rows.append({"name": f.name, "kind": f.kind, "contract_type": f.spark_type,
                         "model_type": types.get(f.name), "record_default": f.record_default,
                         "batch_fill": f.batch_fill})
        for c in self.input_columns:
            if c not in contract.BY_NAME:
                rows.append({"name": c, "kind": None, "contract_type": None, "model_type": types[c],
                             "record_default": None, "batch_fill": None})
        return rows

    def save(self, path: str) -> None:
        """Save the bundle as the current one under ``path``.

        Each save has a folder of its own and the description, written last,
        names it.  So a job that has loaded an earlier bundle can go on.  The
        preprocessing stages are rebuilt from the feature state when it is loaded.
        """
        spark = SparkSession.getActiveSession()
        self.version = uuid.uuid4().hex
        self.folder = f"{path}/{self.version}"
        PipelineModel(self.model.stages[-1:]).write().save(self.folder)
        meta = json.dumps({"version": self.version, "state": json.loads(self.state.to_json()), "fields": self.field_contract()})
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def saved_version(spark: SparkSession, path: str) -> str | None:
        """Version of the bundle saved last under ``path``, None if there is none."""
        try:
            row = spark.read.text(f"{path}/meta").first()
        except AnalysisException:
            return None
        return json.loads(row["value"])["version"] if row else None

    @classmethod
    def exists(cls, spark: SparkSession, path: str) -> bool:
        return cls.saved_version(spark, path) is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        folder = f"{path}/{meta['version']}"
        state = FeatureState.from_json(json.dumps(meta["state"]))
        stages = preprocessor(state, spark).stages + PipelineModel.load(folder).stages
        return cls(PipelineModel(stages), state, meta["version"], folder)

    def with_probability(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with the fraud probability as column ``name``; for scoring one table with several bundles."""
        return self.model.transform(df).select(*[quote_name(c) for c in df.columns], positive_probability("probability").alias(name))

    def importances(self, spark: SparkSession) -> DataFrame:
        """(column, importance, rank) for each source column, from the splits of the saved trees.

        A column's importance is its share of the total impurity reduction, each
        split weighted by the training rows that reach it; all 0 without splits.
        """
        nodes = spark.read.parquet(f"{self.folder}/stages/0_{self.model.stages[-1].uid}/data").select("nodeData.*")
        splits = nodes.where("leftChild >= 0").groupBy(F.col("split.featureIndex").alias("position")).agg(F.sum(F.col("gain") * F.col("rawCount")).alias("gain"))
        places = spark.createDataFrame([(p, c) for p, c, _ in layout(self.state)], "position int, column string")
        columns = places.join(splits, "position", "left").groupBy("column").agg(F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain"))
        share = F.coalesce(F.try_divide("gain", F.sum("gain").over(Window.partitionBy())), F.lit(0.0))
        return columns.select("column", share.alias("importance"),  # one row for each column
                              F.row_number().over(Window.orderBy(F.desc("gain"), "column")).alias("rank"))

    def score(self, df: DataFrame, key: str = KEY, keep: list[str] | None = None) -> DataFrame:
        """(keep..., key, fraud_probability, prediction) for raw joined rows.

        Column names are normalized first; columns the bundle does not use are
        ignored, and a used column that is missing is an error.  Scoring is a
        chain of projections: no shuffle, no Python.
        """
        df = normalize_names(df)
        keep = keep or []
        missing = [c for c in self.input_columns if c not in df.columns]
        if missing:
            raise ValueError(f"input lacks columns the model uses: {missing[:10]}")
        cols = list(dict.fromkeys(keep + [key] + self.input_columns))
        out = self.model.transform(df.select(*[quote_name(c) for c in cols]))
        return out.select(*keep, key, positive_probability("probability").alias("fraud_probability"),
                          F.col("prediction").cast("double").alias("prediction"))


def fit_bundles(fit_rows: DataFrame, score_columns: list[str], kinds: tuple[str, ...], folder: str) -> dict[str, ModelBundle]:
    """One bundle for each kind of classifier, all with the feature state of ``fit_rows`` and of no other rows.

    ``score_columns`` are the columns that rows to be scored will have.  The
    prepared rows are written under ``folder`` once and read by every fit.
    """
    spark = fit_rows.sparkSession
    state = fit_state(fit_rows, score_columns)
    prepare = preprocessor(state, spark)
    path = f"{folder}/{uuid.uuid4().hex}"
    write_prepared(prepare.transform(fit_rows.select(LABEL, *[quote_name(c) for c in state.input_columns])).select(LABEL, "features"), path, width=state.width)
    prepared = read_for_fit(spark, path)
    return {kind: ModelBundle(PipelineModel([*prepare.stages, train(prepared, kind)]), state) for kind in kinds}


def service_view(scored: DataFrame, keep: list[str]) -> DataFrame:
    """The service's reply shape: keys, probability and a boolean decision."""
    return scored.select(*keep, "fraud_probability", fraud_flag("prediction").alias("fraud"))
