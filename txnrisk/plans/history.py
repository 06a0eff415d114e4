"""Features from what a card did before a transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.history import recent_activity
from txnrisk.sources import tables
from txnrisk.sources.tables import KEY

DAY = 86_400


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each labeled transaction and each to be scored, what its card did in the 24 hours before and when it was last used.

    A card's history runs across both tables and goes by TransactionDT, however late a row was delivered.
    """
    needed = ["TransactionDT", "card1", "TransactionAmt"]
    both = None
    for which, name in tables.TRANSACTIONS.items():
        rows = tables.transactions(spark, data_dir, which, needed).select(F.lit(name).alias("table_name"), KEY, *needed)
        both = rows if both is None else both.unionByName(rows)
    recent = recent_activity(both, "card1", "TransactionDT", "TransactionAmt", DAY)
    return both.join(recent, ["card1", "TransactionDT"]).select(
        "table_name", KEY, F.col("n_recent").alias("n_24h"), F.col("amount_recent").alias("amount_24h"),
        F.col("since_last").alias("seconds_since_last"))


CARD_HISTORY_FEATURES_SQL = """
WITH t AS (
  SELECT DISTINCT 'txn_train' AS table_name, TransactionID, TransactionDT, card1, TransactionAmt FROM txn_train
  UNION ALL
  SELECT DISTINCT 'txn_test', TransactionID, TransactionDT, card1, TransactionAmt FROM txn_test)
SELECT table_name, TransactionID, CAST(count(*) OVER day AS BIGINT) AS n_24h,
       coalesce(sum(TransactionAmt) OVER day, 0) AS amount_24h,
       TransactionDT - max(TransactionDT) OVER earlier AS seconds_since_last
FROM t
WINDOW day AS (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
