import math

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import profile
from txnrisk.operators.schema import align, column_roles, normalize_names


def test_normalize_names_renames_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "TransactionID long, `id-01` double, ` DeviceType` string")
    once = normalize_names(df)
    assert once.columns == ["TransactionID", "id_01", "DeviceType"]
    assert normalize_names(once).columns == once.columns
    assert once.collect()[0] == (1, 2.0, "x")


def test_normalize_names_fails_on_collision(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "`id-01` double, id_01 double")
    with pytest.raises(ValueError, match="id-01"):
        normalize_names(df)


def test_align_keeps_label_and_sorts_by_code_point(spark):
    tr = spark.createDataFrame([(1, 0, 1.0, 2.0)], "TransactionID long, isFraud int, addr1 double, V1 double")
    te = spark.createDataFrame([(1, 1.0, "a")], "TransactionID long, V1 double, extra string")
    kept = [a.column for a in align(tr, te) if a.kept]
    assert kept == ["TransactionID", "V1", "isFraud"]


def test_column_roles_ranks_within_role(spark):
    df = spark.createDataFrame([(1, 0, 1.0, 2, "a", True)],
                               "TransactionID long, isFraud int, C2 double, C10 long, M1 string, flag boolean")
    roles = {c: (r, k) for c, _, r, k in column_roles(df)}
    assert roles["C10"] == ("numeric", 0) and roles["C2"] == ("numeric", 1)
    assert roles["M1"] == ("categorical", 0) and roles["flag"] == ("categorical", 1)
    assert roles["TransactionID"] == ("key", None) and roles["isFraud"] == ("label", None)


def test_null_counts_nan_is_not_null_and_empty_table(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    r = profile.null_counts(df).collect()[0]
    assert (r["n_null"], r["n_rows"]) == (1, 3)
    empty = spark.createDataFrame([], "x double")
    r = profile.null_counts(empty).collect()[0]
    assert r["n_rows"] == 0 and r["null_ratio"] is None


def test_describe_nan_is_max_and_poisons_mean(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None), (float("nan"), None)], "a double, b double")
    rows = {r["column"]: r for r in profile.describe(df, ["a", "b"]).collect()}
    assert rows["a"]["n"] == 3 and math.isnan(rows["a"]["mean"]) and math.isnan(rows["a"]["max"])
    assert rows["a"]["min"] == 1.0
    assert rows["b"]["n"] == 0 and rows["b"]["mean"] is None


def test_shape_counts_distinct_rows_with_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "k long, v string")
    r = profile.shape(df, "t").collect()[0]
    assert (r["n_rows"], r["n_distinct"], r["n_cols"]) == (3, 2, 2)
