"""The training and scoring jobs end to end, on the smallest tables with few columns and few trees."""

import math
import os
import shutil
import subprocess
import sys

import pytest

from txnrisk.operators import models
from txnrisk.plans import  training
from txnrisk.sources import tables
from txnrisk.streaming import jobs


FIELDS = ["TransactionID", "isFraud", "TransactionDT", "TransactionAmt", "ProductCD", "card1", "card4", "dist1", "dist2", "C1", "D1", "M4", "V1", "V96",
          "V105", "V109", "V281", "V300", "id_01", "id_12", "id_30", "DeviceType"]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name in ("txn_train", "txn_test", "id_train", "id_test", "score_requests", "upload_lines", "prediction_log"):
        rows = tables.read_table(spark, f"{data_root}/sf0.001", name)
        if name[:2] in ("tx", "id"):
            rows = rows.select(*[c for c in rows.columns if c in FIELDS])
        rows.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(models.BOOSTED, "maxIter", 3)
        patch.setitem(models.FOREST, "numTrees", 3)
        patch.setitem(models.FOREST, "maxDepth", 4)
        yield path


@pytest.fixture(scope="module")
def metrics(spark, folder):
    return {r["model"]: r for r in training.train_fraud_model(spark, folder).collect()}


def _scores(rows):
    return sorted((r["TransactionID"], r["fraud_probability"]) for r in rows)


def test_medians_leave_the_rows_to_be_scored_unjoined(spark, folder, tmp_path):
    path = shutil.copytree(folder, tmp_path / "tables").as_posix()
    assert training.approx_imputation_medians(spark, path).count() > 0
    assert os.path.exists(training._path(spark, path, "joined_train")) and not os.path.exists(training._path(spark, path, "joined_test"))
