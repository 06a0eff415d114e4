import math

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from txnrisk.operators import features, models
from txnrisk.operators.models import ModelBundle, train
from pyspark.ml import PipelineModel


def test_category_indexes_by_frequency_then_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    idx = {r["value"]: (r["idx"], r["width"]) for r in features.category_indexes(df, ["v"]).collect()}
    assert idx == {"c": (0, 3), "a": (1, 3), "b": (2, 3)}


def _state(spark, fit):
    return features.fit_state(fit, fit.columns)


def test_preprocessor_imputes_and_one_hot_encodes(spark):
    fit = spark.createDataFrame(
        [(1, 0, 1.0, "b"), (2, 0, 2.0, "a"), (3, 1, 3.0, "c"), (4, 0, 4.0, "c"), (5, 1, None, None),
         (6, 0, float("nan"), "")],
        "TransactionID long, isFraud int, x double, v string")
    state = _state(spark, fit)
    assert state.numeric == [("x", "double", 2.0)]
    # The empty string is a category of its own (exact text).
    assert state.categorical == [("v", "string", ["c", "", "a", "b"])]
    pre = features.preprocessor(state, spark)
    rows = spark.createDataFrame([(10, None, None), (11, 7.0, "c"), (12, float("nan"), "unseen"), (13, 1.0, "")],
                                 "TransactionID long, x double, v string")
    out = {r["TransactionID"]: r["f"] for r in
           pre.transform(rows).select("TransactionID", vector_to_array("features").alias("f")).collect()}
    assert out[10] == [2.0, 0.0, 0.0, 0.0, 0.0]
    assert out[11] == [7.0, 1.0, 0.0, 0.0, 0.0]
    assert out[12] == [2.0, 0.0, 0.0, 0.0, 0.0]
    assert out[13] == [1.0, 0.0, 1.0, 0.0, 0.0]
    assert features.layout(state) == [(0, "x", None), (1, "v", "c"), (2, "v", ""), (3, "v", "a"), (4, "v", "b")]


def test_numerics_travel_through_the_stages_as_one_column(spark):
    names = [f"x{i}" for i in range(40)]
    df = spark.createDataFrame([(1, 0, *map(float, range(40)), "a"), (2, 1, *[None] * 39, 7.0, "b")],
                               "TransactionID long, isFraud int, " + ", ".join(f"{n} double" for n in names) + ", v string")
    pre = features.preprocessor(_state(spark, df), spark)
    out = pre.transform(df)
    assert len(out.columns) - len(df.columns) == 5  # numerics, text, index, one-hot block, features
    got = {r[0]: r[1] for r in out.select("TransactionID", vector_to_array("features")).collect()}
    order = sorted(range(40), key=lambda i: names[i])
    assert got[1] == [*map(float, order), 1.0, 0.0] and got[2] == [7.0 if i == 39 else float(i) for i in order] + [0.0, 1.0]
    assert pre.transform(df.limit(0)).count() == 0


def test_sparse_and_unusable_columns_are_dropped(spark):
    rows = [(i, i % 2, float(i), None if i else 1.0, None) for i in range(20)]
    fit = spark.createDataFrame(rows, "TransactionID long, isFraud int, x double, mostly_null double, s string")
    state = _state(spark, fit)
    assert [c for c, _, _ in state.numeric] == ["x"]
    assert set(state.dropped) == {"mostly_null", "s"}


def test_encode_categories_flags_null_and_unseen(spark):
    cats = spark.createDataFrame([("v", "a", 0, 2), ("v", "b", 1, 2)], "column string, value string, idx int, width int")
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "TransactionID long, v string")
    got = {r["TransactionID"]: (r["category_index"], r["hot_slot"], r["width"])
           for r in features.encode_categories(rows, cats, ["v"]).collect()}
    assert got == {1: (0, 0, 2), 2: (2, None, 2), 3: (2, None, 2)}


def _toy(spark, n=400):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(n):
        a = float(rng.normal())
        b = float(rng.normal())
        y = int(a + 0.5 * b + rng.normal(scale=0.5) > 0.8)
        rows.append((i, y, a, b, "p" if i % 3 else "q"))
    return spark.createDataFrame(rows, "TransactionID long, isFraud int, a double, b double, c string")


def test_logistic_probability_follows_its_coefficients(spark):
    df = _toy(spark)
    state = _state(spark, df)
    pre = features.preprocessor(state, spark)
    prepared = pre.transform(df).select("TransactionID", "isFraud", "features")
    model = train(prepared, "logistic")
    w, b = model.coefficients.toArray(), model.intercept
    for r in model.transform(prepared).select(vector_to_array("features").alias("x"),
                                              vector_to_array("probability").alias("p")).take(20):
        assert abs(1 / (1 + math.exp(-(b + float(np.dot(w, r["x"]))))) - r["p"][1]) < 1e-9


def test_boosted_probability_follows_tree_margins_and_bundle_round_trips(spark, tmp_path):
    df = _toy(spark)
    state = _state(spark, df)
    pre = features.preprocessor(state, spark)
    prepared = pre.transform(df).select("TransactionID", "isFraud", "features")
    # A short boosting run keeps the unit test fast; the formula is the same.
    gbt = train(prepared, "boosted_trees", maxIter=5)
    for r in gbt.transform(prepared).select("features", vector_to_array("probability").alias("p")).take(10):
        margin = sum(wt * t.predict(r["features"]) for wt, t in zip(gbt.treeWeights, gbt.trees))
        assert abs(1 / (1 + math.exp(-2 * margin)) - r["p"][1]) < 1e-9
    bundle = ModelBundle(PipelineModel(pre.stages + [gbt]), state)
    path = str(tmp_path / "bundle")
    bundle.save(path)
    again = ModelBundle.load(spark, path)
    raw = df.drop("isFraud").withColumnRenamed("a", "a")
    one = {r["TransactionID"]: r["fraud_probability"] for r in bundle.score(raw).collect()}
    two = {r["TransactionID"]: r["fraud_probability"] for r in again.score(raw).collect()}
    assert one == two and len(one) == 400 and all(0 <= p <= 1 for p in one.values())


def test_stored_vectors_are_fitted_in_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "FIT_PART_BYTES", 64 << 10)
    rows = spark.range(40_000).select((F.col("id") % 2).alias("isFraud"), F.rand(1).alias("x")).coalesce(1)
    models.write_prepared(rows, str(tmp_path / "rows"))
    found = models.read_for_fit(spark, str(tmp_path / "rows"))
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) <= 20_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") != str(64 << 10)


def test_vectors_that_repeat_are_fitted_in_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "FIT_FILE_VALUES", 10_000)
    rows = spark.range(40_000).select((F.col("id") % 2).alias("isFraud"), F.array_repeat(F.lit(1.0), 5).alias("features")).coalesce(1)
    models.write_prepared(rows, str(tmp_path / "rows"), width=5)
    sizes = [r["count"] for r in models.read_for_fit(spark, str(tmp_path / "rows")).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) <= 4 * 2_000
