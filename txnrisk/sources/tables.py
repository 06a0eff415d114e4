"""Reading the delivered tables and building the joined transaction tables.

Transactions arrive with exact repeats (rows equal in ``TransactionID`` are
copies), so they are de-duplicated before use.  Identity rows are de-duplicated
on every column: exact repeats collapse, while two different identity rows for
one key both survive and multiply that transaction's joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.schema import normalize_names

KEY = "TransactionID"
LABEL = "isFraud"

TRANSACTIONS = {"train": "txn_train", "test": "txn_test"}
IDENTITIES = {"train": "id_train", "test": "id_test"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_transactions(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction.

    Repeated transaction rows are whole copies, so a distinct over any
    projection that keeps the key leaves exactly one row per key.  Projecting
    first lets the scan read only the needed columns.
    """
    if columns is not None:
        cols = [KEY] + [c for c in columns if c != KEY]
        df = df.select(*cols)
    return df.distinct()


def distinct_by_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct rows, brought together by their key.

    Wide rows are shuffled once, for this and for a join on the key.  A plain
    distinct would first hold all rows of an input file's part in memory, or
    spill them, and shuffle them again for the join.
    """
    return df.repartition(key).distinct()


def transactions(spark: SparkSession, data_dir: str, which: str = "train",
                 columns: list[str] | None = None) -> DataFrame:
    raw = normalize_names(read_table(spark, data_dir, TRANSACTIONS[which]))
    return distinct_transactions(raw, columns)


def identities(spark: SparkSession, data_dir: str, which: str = "train") -> DataFrame:
    """Distinct identity rows under normalized column names."""
    return normalize_names(read_table(spark, data_dir, IDENTITIES[which])).distinct()


def enrich(tx: DataFrame, identity: DataFrame, key: str = KEY) -> DataFrame:
    """Left equi-join of transactions to identity rows on the key.

    One key column comes out; unmatched transactions get NULL identity fields.
    Neither side is broadcast: both grow with the data, so Spark (and AQE) pick
    a shuffle join and split skewed partitions at run time.
    """
    return tx.join(identity, key, "left")


def joined(spark: SparkSession, data_dir: str, which: str = "train",
           txn_columns: list[str] | None = None) -> DataFrame:
    """Distinct transactions left-joined to distinct identity rows.

    ``txn_columns`` limits the transaction columns read; identity rows are
    always de-duplicated on all their columns, since that fixes how many joined
    rows a transaction has.
    """
    raw = normalize_names(read_table(spark, data_dir, TRANSACTIONS[which]))
    if txn_columns is not None:
        raw = raw.select(KEY, *[c for c in txn_columns if c != KEY])
    return enrich(distinct_by_key(raw), identities(spark, data_dir, which))


def attach_labels(df: DataFrame, labels: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Left-join the distinct (key, label) pairs of ``labels`` onto ``df``."""
    return df.join(labels.select(key, label).distinct(), key, "left")
