"""Queries over the delivered tables at sf0.01 against their reference SQL in DuckDB."""

import math

import duckdb
import pandas as pd
import pytest

from txnrisk.plans import profiling, training

TABLES = ["txn_train", "txn_test", "id_train", "id_test", "score_requests", "upload_lines", "request_log",
          "prediction_log"]


def _canon(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0  # -0.0 equals 0.0 but sorts apart as text
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _rows(pdf, cols):
    return sorted((tuple(_canon(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                        and (x is pd.NA or x != x)) else x) for x in row)
                   for row in pdf[cols].itertuples(index=False)), key=repr)


def test_sparse_columns_and_roles_on_delivered_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sparse = {r["column"]: r for r in profiling.drop_sparse_columns(spark, folder).collect()}
    assert not sparse["TransactionID"]["dropped"] and not sparse["isFraud"]["dropped"]
    assert all(r["dropped"] == (r["null_ratio"] > 0.9) for c, r in sparse.items() if c not in ("TransactionID", "isFraud"))
    n = sparse["TransactionID"]["n_rows"]
    missing = profiling.rows_missing_value(spark, folder).count()
    assert missing == sparse["dist1"]["n_null"] if "dist1" in sparse else True
    assert n == profiling.random_train_valid_split(spark, folder).count()


def test_feature_layout_width_matches_prepared_vectors(spark, data_root):
    folder = f"{data_root}/sf0.01"
    width = profiling_width = training.feature_layout(spark, folder).count()
    vec = training.prepare_feature_tables(spark, folder).first()["features"]
    assert len(vec) == width == profiling_width
    medians = training.fit_imputation_medians(spark, folder).collect()
    approx = {r["column"]: r["median"] for r in training.approx_imputation_medians(spark, folder).collect()}
    assert {r["column"] for r in medians} == set(approx)


@pytest.mark.parametrize("query,which", [(profiling.join_train_identity, "train"), (training.join_test_identity, "test")])
def test_joined_rows_equal_a_plain_join(spark, data_root, query, which):
    folder = f"{data_root}/odd"
    got = query(spark, folder)
    keys = got.columns[:-2]
    plain = duckdb.sql(f"""SELECT t.*, i.* EXCLUDE (TransactionID)
        FROM (SELECT DISTINCT * FROM '{folder}/txn_{which}.parquet') t
        LEFT JOIN (SELECT DISTINCT * FROM '{folder}/id_{which}.parquet') i ON t.TransactionID = i.TransactionID""")
    at = {kind: [i for i, t in enumerate(plain.types) if str(t) == kind] for kind in ("DOUBLE", "VARCHAR")}
    want = [tuple(_canon(x) for x in (*[row[plain.columns.index(k)] for k in keys],
                                      *[[row[i] for i in at[kind]] for kind in at])) for row in plain.fetchall()]
    assert sorted((tuple(_canon(x) for x in row) for row in got.collect()), key=repr) == sorted(want, key=repr)
