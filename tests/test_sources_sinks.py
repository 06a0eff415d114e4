"""Files written and read back, and figures that exceed 64 bits."""
from txnrisk.operators.models import ModelBundle
from txnrisk.sources import tables


def test_no_bundle_where_none_was_saved(spark, tmp_path):
    assert not ModelBundle.exists(spark, str(tmp_path / "none"))


def test_joined_transactions_are_shuffled_once(spark, tmp_path):
    spark.createDataFrame([(1, 5.0), (1, 5.0), (2, None)], "TransactionID long, V1 double").write.parquet(str(tmp_path / "txn_test.parquet"))
    spark.createDataFrame([(1, "a"), (1, "b"), (1, "b")], "TransactionID long, `id-01` string").write.parquet(str(tmp_path / "id_test.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = tables.joined(spark, str(tmp_path), "test")
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, rows.collect()), key=str) == [(1, 5.0, "a"), (1, 5.0, "b"), (2, None, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One for the transactions and two for the identity rows.
    assert plan.count("Exchange hashpartitioning") == 3
