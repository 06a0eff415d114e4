"""Training jobs: split, feature preparation, the three classifiers, the bundle.

The joined labeled table with its split column, and the joined unlabeled
table, are written once to the work folder and every later step reads them
back, so no fit or report re-runs the de-duplication and joins.  The prepared
feature table is written partitioned by split, so a fit reads only the train
partition.  Results are memoized per session and data folder: the reports
over one folder share one fitted feature state and one set of models.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import scoped_path, work_dir
from txnrisk.functions.columns import positive_probability
from txnrisk.operators import evaluate, features
from txnrisk.operators.drift import distribution_distances
from txnrisk.operators.models import MODEL_KINDS, ModelBundle, fit_bundles, predict, read_for_fit, train, write_prepared
from txnrisk.operators.schema import align, normalize_names, role_of
from txnrisk.plans.profiling import keyed_split, packed_rows
from txnrisk.sources import csv_files, tables
from txnrisk.sources.tables import KEY, LABEL

_LOCK = threading.RLock()
_MEMO: dict[tuple, object] = {}


def _delivery(spark: SparkSession, data_dir: str) -> str:
    """Size and time of the four transaction and identity tables; a new delivery changes it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    seen = []
    for name in [*tables.TRANSACTIONS.values(), *tables.IDENTITIES.values()]:
        path = jvm.org.apache.hadoop.fs.Path(tables.table_path(data_dir, name))
        files = path.getFileSystem(conf)
        if files.exists(path):
            seen += [files.getContentSummary(path).getLength(), files.getFileStatus(path).getModificationTime()]
    return str(seen)


def _memo(spark: SparkSession, data_dir: str, what: str, build):
    key = (spark.sparkContext.applicationId, data_dir, _delivery(spark, data_dir), what)
    with _LOCK:
        if key not in _MEMO:
            _MEMO[key] = build()
        return _MEMO[key]


def _path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder of this session and delivery, so that no other process writes to it."""
    return scoped_path(spark, "tables", spark.sparkContext.applicationId, data_dir, _delivery(spark, data_dir)) + "/" + name


def labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined train with ``split`` and ``u``, written once and read back."""
    def build():
        path = _path(spark, data_dir, "joined_train")
        keyed_split(tables.joined(spark, data_dir, "train")).write.mode("overwrite").parquet(path)
        return path
    return spark.read.parquet(_memo(spark, data_dir, "labeled", build))


def unlabeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined test, written once and read back."""
    def build():
        path = _path(spark, data_dir, "joined_test")
        tables.joined(spark, data_dir, "test").write.mode("overwrite").parquet(path)
        return path
    return spark.read.parquet(_memo(spark, data_dir, "unlabeled", build))


def split_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return labeled_table(spark, data_dir), unlabeled_table(spark, data_dir)


def score_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """Columns of joined test, for fits that need none of its rows."""
    return tables.joined(spark, data_dir, "test").columns


def join_test_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction to be scored with each of its identity rows, from the joined table stored as Parquet."""
    return packed_rows(unlabeled_table(spark, data_dir), [KEY, "TransactionDT", "card1"])


def fit_rows(spark: SparkSession, data_dir: str, fit_on: str = "train") -> DataFrame:
    jt = labeled_table(spark, data_dir)
    rows = jt.filter(F.col("split") == "train") if fit_on == "train" else jt
    return rows.drop("split", "u")


def _feature_columns(spark: SparkSession, data_dir: str, fit_on: str = "train") -> features.FeatureColumns:
    def build():
        return features.feature_columns(fit_rows(spark, data_dir, fit_on), score_columns(spark, data_dir))
    return _memo(spark, data_dir, f"columns:{fit_on}", build)


def feature_state(spark: SparkSession, data_dir: str, fit_on: str = "train") -> features.FeatureState:
    def build():
        return features.fit_state(fit_rows(spark, data_dir, fit_on), score_columns(spark, data_dir))
    return _memo(spark, data_dir, f"state:{fit_on}", build)


def prepared_table(spark: SparkSession, data_dir: str, fit_on: str = "train") -> DataFrame:
    """(TransactionID, split, isFraud, features vector) for train, valid and test rows."""
    def build():
        state = feature_state(spark, data_dir, fit_on)
        pre = features.preprocessor(state, spark)
        jt, te = split_tables(spark, data_dir)
        cols = state.input_columns
        lab = pre.transform(jt.select(KEY, "split", LABEL, *cols)).select(KEY, "split", LABEL, "features")
        unl = pre.transform(te.select(KEY, *cols)).select(
            KEY, F.lit("test").alias("split"), F.lit(None).cast("int").alias(LABEL), "features")
        path = _path(spark, data_dir, f"prepared_{fit_on}")
        write_prepared(lab.unionByName(unl), path, ("split",), state.width)
        spark.createDataFrame([(state.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(_path(spark, data_dir, f"state_{fit_on}"))
        return path
    path = _memo(spark, data_dir, f"prepared:{fit_on}", build)
    return spark.read.parquet(path)


def _prepared_output(spark: SparkSession, data_dir: str, fit_on: str) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    p = prepared_table(spark, data_dir, fit_on)
    return p.select(KEY, "split", LABEL, vector_to_array("features").alias("features"))


def prepare_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of train, validation and test rows, fitted on the train split."""
    return _prepared_output(spark, data_dir, "train")


def prepare_features_fit_on_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors with dropped columns, medians and categories learned from all labeled rows."""
    return _prepared_output(spark, data_dir, "all")


def fit_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of every numeric feature column over the train split."""
    cols = _feature_columns(spark, data_dir)
    return features.exact_medians(fit_rows(spark, data_dir), cols.numeric)


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median (rank error 0.1 percent) of every numeric feature column."""
    cols = _feature_columns(spark, data_dir)
    return features.approx_medians(fit_rows(spark, data_dir), cols.numeric)


def fit_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each category of every text feature column, by descending frequency."""
    cols = _feature_columns(spark, data_dir)
    return features.category_indexes(fit_rows(spark, data_dir), cols.categorical)


def _test_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = _feature_columns(spark, data_dir)
    cats = features.category_indexes(fit_rows(spark, data_dir), cols.categorical)
    te = unlabeled_table(spark, data_dir)
    return features.encode_categories(te, cats.select("column", "value", "idx", "width"), cols.categorical)


def encode_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot slot of every categorical value of the joined test rows."""
    return _test_encoding(spark, data_dir)


def category_unseen_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text feature: test rows with NULL or with a category unseen in training."""
    enc = _test_encoding(spark, data_dir)
    unseen = F.col("value").isNotNull() & (F.col("category_index") == F.col("width"))
    counts = enc.groupBy("column").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.count_if(F.col("value").isNull()).alias("n_null"),
                                       F.count_if(unseen).alias("n_unseen"))
    values = (enc.filter(unseen).select("column", "value").distinct()
              .groupBy("column").agg(F.array_sort(F.collect_list("value")).alias("unseen_values")))
    return (counts.join(values, "column", "left")
            .select("column", "n_rows", "n_null", "n_unseen",
                    F.coalesce("unseen_values", F.array().cast("array<string>")).alias("unseen_values")))


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source column and category of every position of the feature vector."""
    state = feature_state(spark, data_dir)
    return spark.createDataFrame(features.layout(state), "position int, column string, category string")


def fitted_model(spark: SparkSession, data_dir: str, kind: str):
    """One classifier fitted on the train split."""
    def build():
        prepared_table(spark, data_dir)
        p = read_for_fit(spark, _path(spark, data_dir, "prepared_train"))
        return train(p.filter(F.col("split") == "train").select(LABEL, "features"), kind)
    return _memo(spark, data_dir, f"model:{kind}", build)


def validation_scores(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """(TransactionID, fraud_probability, prediction) on the validation split."""
    model = fitted_model(spark, data_dir, kind)
    valid = prepared_table(spark, data_dir).filter(F.col("split") == "valid")
    return predict(model, valid)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression fitted on the train split, scored on validation rows."""
    return validation_scores(spark, data_dir, "logistic")


def save_model(spark: SparkSession, data_dir: str, kind: str) -> None:
    """Save one classifier together with the feature state that it was fitted on."""
    state = feature_state(spark, data_dir)
    stages = features.preprocessor(state, spark).stages
    ModelBundle(PipelineModel([*stages, fitted_model(spark, data_dir, kind)]), state).save(bundle_path(spark, data_dir, kind))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-tree random forest fitted on the train split and saved, scored on validation rows."""
    save_model(spark, data_dir, "random_forest")
    return validation_scores(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees fitted on the train split, scored on validation rows."""
    return validation_scores(spark, data_dir, "boosted_trees")


def flagship_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join, drop sparse columns, split, fit features and a logistic regression;
    the scored validation rows with a boolean decision."""
    s = validation_scores(spark, data_dir, "logistic")
    return s.select(KEY, "fraud_probability", (F.col("fraud_probability") > 0.5).alias("fraud"))


def bundle_path(spark: SparkSession, data_dir: str, kind: str = "boosted_trees") -> str:
    return scoped_path(spark, "bundles", data_dir, kind)


METRICS = "model string, n_train bigint, n_valid bigint, auc double, weighted_f1 double"


def _metrics(spark: SparkSession, scored: DataFrame, n_train: int, n_valid: int, path: str) -> DataFrame:
    """Write scored validation rows and the quality of each model on them; returns the latter."""
    scored.write.parquet(f"{path}/scored")
    found = {r["model"]: r for r in evaluate.quality_by_group(spark.read.parquet(f"{path}/scored"), "model", LABEL).collect()}
    rows = [(kind, n_train, n_valid, *([found[kind]["auc"], found[kind]["weighted_f1"]] if kind in found else [None, None])) for kind in MODEL_KINDS]
    spark.createDataFrame(rows, METRICS).coalesce(1).write.parquet(f"{path}/metrics")
    return spark.read.parquet(f"{path}/metrics")


def _all_scored(scored: dict[str, DataFrame]) -> DataFrame:
    rows = None
    for kind, own in scored.items():
        own = own.select(F.lit(kind).alias("model"), LABEL, "fraud_probability", "prediction")
        rows = own if rows is None else rows.unionByName(own)
    return rows


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three classifiers, save the boosted trees as the served bundle and report
    validation quality per model."""
    def build():
        prepared = prepared_table(spark, data_dir)
        counts = {r["split"]: r["count"] for r in prepared.groupBy("split").count().collect()}
        valid = prepared.filter(F.col("split") == "valid")
        scored = {kind: fitted_model(spark, data_dir, kind).transform(valid).select(
            LABEL, positive_probability("probability").alias("fraud_probability"), "prediction") for kind in MODEL_KINDS}
        save_model(spark, data_dir, "boosted_trees")
        return _metrics(spark, _all_scored(scored), counts.get("train", 0), counts.get("valid", 0), _path(spark, data_dir, "quality"))
    return _memo(spark, data_dir, "trained", build)


def train_from_csv(spark: SparkSession, files: dict[str, str], bundle: str) -> DataFrame:
    """As ``train_fraud_model``, from headered CSV files: ``files`` maps txn_train, id_train, txn_test and id_test
    to a file or folder each, ``bundle`` is the folder for the boosted trees.

    Types are inferred from the training files and hold for the others.
    """
    def joined(which: str, types: dict[str, str]) -> DataFrame:
        read = [normalize_names(csv_files.read_csv(spark, files[names[which]], types)).distinct() for names in (tables.TRANSACTIONS, tables.IDENTITIES)]
        return tables.enrich(*read)

    path = f"{work_dir(spark)}/csv_training/{uuid.uuid4().hex}"
    keyed_split(joined("train", {})).write.parquet(f"{path}/joined")
    labeled = spark.read.parquet(f"{path}/joined")
    columns = joined("test", dict(labeled.dtypes)).columns
    counts = {r["split"]: r["count"] for r in labeled.groupBy("split").count().collect()}
    fitted = fit_bundles(labeled.where("split = 'train'").drop("split", "u"), columns, MODEL_KINDS, path)
    valid = labeled.where("split = 'valid'")
    fitted["boosted_trees"].save(bundle)
    return _metrics(spark, _all_scored({kind: own.score(valid, keep=[LABEL]) for kind, own in fitted.items()}),
                    counts.get("train", 0), counts.get("valid", 0), path)


def saved_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """The bundle saved last under ``path``; each is loaded once in a session."""
    version = ModelBundle.saved_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no model is saved in {path}")
    key = (spark.sparkContext.applicationId, path, version)
    with _LOCK:
        if key not in _MEMO:
            _MEMO[key] = ModelBundle.load(spark, path)
        return _MEMO[key]


def fraud_bundle(spark: SparkSession, data_dir: str, kind: str = "boosted_trees") -> ModelBundle:
    """The bundle saved for this data folder; only where there is none yet is one trained."""
    path = bundle_path(spark, data_dir, kind)
    if not ModelBundle.exists(spark, path):
        {"boosted_trees": train_fraud_model, "random_forest": train_random_forest}[kind](spark, data_dir)
    return saved_bundle(spark, path)


def explain_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source columns ranked by how much the saved boosted trees rely on them."""
    return fraud_bundle(spark, data_dir).importances(spark)


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the joined rows to be scored is from the labeled ones."""
    train_rows, test_rows = split_tables(spark, data_dir)
    roles = {a.column: role_of(train_rows.schema[a.column].dataType, a.column) for a in align(train_rows, test_rows) if a.in_train and a.in_test}
    found = distribution_distances(train_rows, test_rows, *([c for c, role in roles.items() if role == wanted] for wanted in ("numeric", "categorical")))
    return found.withColumnsRenamed({"null_share_first": "null_share_train", "null_share_second": "null_share_test"})
