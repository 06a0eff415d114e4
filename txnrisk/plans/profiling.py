"""Data-profiling jobs over the labeled and unlabeled transaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import quote_name, split_uniform
from txnrisk.operators import profile
from txnrisk.operators.schema import align, column_roles as roles_of
from txnrisk.sources import tables
from txnrisk.sources.tables import KEY, LABEL

# Share of NULLs above which a column is dropped from the features.
SPARSE_THRESHOLD = 0.9
SPLIT_SEED = 42
TRAIN_SHARE = 0.8


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labeled transactions per fraud label."""
    txn = tables.read_table(spark, data_dir, "txn_train").select(KEY, LABEL)
    return profile.class_balance(txn, LABEL, KEY).select(LABEL, "n")


CLASS_BALANCE_SQL = """
SELECT isFraud, CAST(count(DISTINCT TransactionID) AS BIGINT) AS n
FROM txn_train GROUP BY isFraud
"""


def fraud_identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per label and how many of them have identity data."""
    txn = tables.transactions(spark, data_dir, "train", [LABEL])
    ids = tables.read_table(spark, data_dir, "id_train").select(KEY).distinct().withColumn("__has", F.lit(1))
    j = txn.join(ids, KEY, "left")
    return (j.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_transactions"),
                                 F.count("__has").alias("n_with_identity"))
            .select(LABEL, "n_transactions", "n_with_identity",
                    (F.col("n_with_identity") / F.col("n_transactions")).alias("share_with_identity")))


FRAUD_IDENTITY_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, isFraud FROM txn_train),
     i AS (SELECT DISTINCT TransactionID FROM id_train)
SELECT t.isFraud, CAST(count(*) AS BIGINT) AS n_transactions,
       CAST(count(i.TransactionID) AS BIGINT) AS n_with_identity,
       count(i.TransactionID) / count(*) AS share_with_identity
FROM t LEFT JOIN i ON t.TransactionID = i.TransactionID
GROUP BY t.isFraud
"""


def describe_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of TransactionAmt over distinct transactions."""
    txn = tables.transactions(spark, data_dir, "train", ["TransactionAmt"])
    a = F.col("TransactionAmt")
    return txn.agg(F.count(a).alias("n"), F.avg(a).alias("mean"), F.stddev_samp(a).alias("stddev"),
                   F.min(a).alias("min"), F.max(a).alias("max"))


DESCRIBE_AMOUNT_SQL = """
WITH t AS (SELECT DISTINCT TransactionID, TransactionAmt FROM txn_train)
SELECT CAST(count(TransactionAmt) AS BIGINT) AS n, avg(TransactionAmt) AS mean,
       stddev_samp(TransactionAmt) AS stddev, min(TransactionAmt) AS min, max(TransactionAmt) AS max
FROM t
"""


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the joined labeled table."""
    j = tables.joined(spark, data_dir, "train")
    cols = profile.numeric_columns(j, exclude=(KEY, LABEL))
    return profile.describe(j, cols)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every column of joined train and joined test."""
    parts = []
    for which, name in (("train", "joined_train"), ("test", "joined_test")):
        j = tables.joined(spark, data_dir, which)
        parts.append(profile.null_counts(j).select(F.lit(name).alias("table_name"), "column", "n_null",
                                                   "n_rows", "null_ratio"))
    return parts[0].unionByName(parts[1])


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, distinct-row and column counts of the raw inputs and the joined tables."""
    parts = []
    for name in ("txn_train", "id_train", "txn_test", "id_test"):
        df = tables.read_table(spark, data_dir, name)
        # Transaction rows equal in TransactionID are whole copies.
        parts.append(profile.shape(df, name, distinct_key=KEY if name.startswith("txn") else None))
    for which in ("train", "test"):
        parts.append(profile.shape(tables.joined(spark, data_dir, which), f"joined_{which}", joined=True))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def identity_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and orphan keys of each identity table against its transactions."""
    parts = []
    for which in ("train", "test"):
        raw = tables.read_table(spark, data_dir, tables.IDENTITIES[which])
        per_key = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
                   .groupBy(KEY).agg(F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct")))
        txn_keys = (tables.read_table(spark, data_dir, tables.TRANSACTIONS[which]).select(KEY).distinct()
                    .withColumn("__tx", F.lit(1)))
        k = per_key.join(txn_keys, KEY, "left")
        parts.append(k.agg(
            F.lit(tables.IDENTITIES[which]).alias("identity_table"),
            F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_keys"),
            F.count_if(F.col("__distinct") >= 2).alias("n_conflicting_keys"),
            F.count_if(F.col("__tx").isNull()).alias("n_orphan_keys"),
            F.count_if(F.col("__tx").isNotNull()).alias("n_matched_keys")))
    return parts[0].unionByName(parts[1])


IDENTITY_KEY_CHECK_SQL = """
WITH sides AS (
  SELECT 'id_train' AS identity_table, * FROM (
    WITH d AS (SELECT DISTINCT * FROM id_train),
         k AS (SELECT TransactionID, count(*) AS nd FROM d GROUP BY TransactionID),
         t AS (SELECT DISTINCT TransactionID FROM txn_train)
    SELECT (SELECT count(*) FROM id_train) AS n_rows, count(*) AS n_keys,
           count(*) FILTER (WHERE nd >= 2) AS n_conflicting_keys,
           count(*) FILTER (WHERE t.TransactionID IS NULL) AS n_orphan_keys,
           count(*) FILTER (WHERE t.TransactionID IS NOT NULL) AS n_matched_keys
    FROM k LEFT JOIN t ON k.TransactionID = t.TransactionID)
  UNION ALL
  SELECT 'id_test' AS identity_table, * FROM (
    WITH d AS (SELECT DISTINCT * FROM id_test),
         k AS (SELECT TransactionID, count(*) AS nd FROM d GROUP BY TransactionID),
         t AS (SELECT DISTINCT TransactionID FROM txn_test)
    SELECT (SELECT count(*) FROM id_test) AS n_rows, count(*) AS n_keys,
           count(*) FILTER (WHERE nd >= 2) AS n_conflicting_keys,
           count(*) FILTER (WHERE t.TransactionID IS NULL) AS n_orphan_keys,
           count(*) FILTER (WHERE t.TransactionID IS NOT NULL) AS n_matched_keys
    FROM k LEFT JOIN t ON k.TransactionID = t.TransactionID))
SELECT identity_table, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_keys AS BIGINT) AS n_keys,
       CAST(n_conflicting_keys AS BIGINT) AS n_conflicting_keys,
       CAST(n_orphan_keys AS BIGINT) AS n_orphan_keys, CAST(n_matched_keys AS BIGINT) AS n_matched_keys
FROM sides
"""


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """id_test under normalized column names, every row unchanged."""
    from txnrisk.operators.schema import normalize_names
    return normalize_names(tables.read_table(spark, data_dir, "id_test"))


def align_train_test_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns joined train and joined test share, with their types."""
    tr = tables.joined(spark, data_dir, "train")
    te = tables.joined(spark, data_dir, "test")
    rows = [(a.column, a.in_train, a.in_test, a.kept, a.train_type, a.test_type) for a in align(tr, te)]
    return spark.createDataFrame(rows, "column string, in_train boolean, in_test boolean, kept boolean, "
                                       "train_type string, test_type string")


def _kept_train(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = tables.joined(spark, data_dir, "train")
    te = tables.joined(spark, data_dir, "test")
    return tr.select(*[a.column for a in align(tr, te) if a.kept])


def sparse_columns(kept_train: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """(column, n_null, n_rows, null_ratio, dropped) over the kept train columns."""
    nc = profile.null_counts(kept_train)
    never = F.col("column").isin(KEY, LABEL)
    return nc.select("column", "n_null", "n_rows", "null_ratio",
                     (~never & F.coalesce(F.col("null_ratio") > threshold, F.lit(False))).alias("dropped"))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept columns whose NULL share in joined train exceeds 90 percent."""
    return sparse_columns(_kept_train(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each kept, not dropped column: key, label, numeric, categorical or unused."""
    kept = _kept_train(spark, data_dir)
    dropped = [r["column"] for r in sparse_columns(kept).filter("dropped").select("column").collect()]
    rows = roles_of(kept.drop(*dropped))
    return spark.createDataFrame(rows, "column string, data_type string, role string, rank int")


def rows_missing_value(spark: SparkSession, data_dir: str, column: str = "dist1") -> DataFrame:
    """Joined labeled rows whose ``column`` is NULL.

    Only the key, the label and the chosen column are read from the
    transaction table; identity rows keep all columns, since they fix the
    number of joined rows per transaction.
    """
    txn_cols = tables.read_table(spark, data_dir, "txn_train").columns
    wanted = [LABEL] + ([column] if column in txn_cols and column not in (KEY, LABEL) else [])
    return profile.missing_rows(tables.joined(spark, data_dir, "train", wanted), column, [KEY, LABEL])


ROWS_MISSING_VALUE_SQL = """
WITH t AS (SELECT DISTINCT * FROM txn_train), i AS (SELECT DISTINCT * FROM id_train)
SELECT t.TransactionID, t.isFraud, t.dist1 AS value
FROM t LEFT JOIN i ON t.TransactionID = i.TransactionID
WHERE t.dist1 IS NULL
"""


def keyed_split(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``u`` and ``split`` ('train' when u < train_share, else 'valid')."""
    u = split_uniform(key, seed)
    return df.withColumn("u", u).withColumn("split", F.when(F.col("u") < train_share, "train").otherwise("valid"))


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or validation for each labeled transaction by a seeded hash of its key."""
    keys = tables.read_table(spark, data_dir, "txn_train").select(KEY).distinct()
    return keyed_split(keys).select(KEY, "split", "u")


TRAIN_VALID_SPLIT_SQL = """
WITH k AS (SELECT DISTINCT TransactionID FROM txn_train),
     u AS (SELECT TransactionID,
                  ('0x' || substr(md5('42:' || CAST(TransactionID AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u
           FROM k)
SELECT TransactionID, CASE WHEN u < 0.8 THEN 'train' ELSE 'valid' END AS split, u FROM u
"""


def random_train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed Bernoulli 80/20 split of the joined labeled rows, seed 42.

    Each row draws once from a seeded uniform, so every row lands in exactly
    one split in a single pass; the draw depends on partitioning.
    """
    j = tables.joined(spark, data_dir, "train").select(KEY)
    return j.select(KEY, F.when(F.rand(SPLIT_SEED) < TRAIN_SHARE, "train").otherwise("valid").alias("split"))


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and frauds per split, with each label's share of its split."""
    txn = tables.read_table(spark, data_dir, "txn_train").select(KEY, LABEL).distinct()
    s = keyed_split(txn).groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    return s.select("split", LABEL, "n", (F.col("n") / F.sum("n").over(Window.partitionBy("split"))).alias("share"))


SPLIT_CLASS_BALANCE_SQL = """
WITH k AS (SELECT DISTINCT TransactionID, isFraud FROM txn_train),
     s AS (SELECT isFraud, CASE WHEN ('0x' || substr(md5('42:' || CAST(TransactionID AS VARCHAR)), 1, 8))::BIGINT
                                     / 4294967296.0 < 0.8 THEN 'train' ELSE 'valid' END AS split FROM k),
     c AS (SELECT split, isFraud, count(*) AS n FROM s GROUP BY split, isFraud)
SELECT split, isFraud, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""


def packed_rows(joined: DataFrame, keys: list[str]) -> DataFrame:
    """Every joined row: the given columns, then its double and its string columns as arrays in column order."""
    by_type = {t: [quote_name(c) for c, kind in joined.dtypes if kind == t] for t in ("double", "string")}
    return joined.selectExpr(*keys, f"array({', '.join(by_type['double'])}) AS numbers",
                        f"array({', '.join(by_type['string'])}) AS texts")


def join_train_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labeled transaction with each of its identity rows.  Later jobs take the
    joined table itself, with all columns under their names, from ``tables.joined``."""
    return packed_rows(tables.joined(spark, data_dir, "train"), [KEY, LABEL, "TransactionDT", "card1"])


def device_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined labeled rows, frauds and fraud rate per device type and device family.

    The family is DeviceInfo in lower case up to the first ' build/', '/' or ';'."""
    family = F.regexp_replace(F.lower("DeviceInfo"), r"(?s)( build/|/|;).*", "")
    family = F.nullif(F.regexp_replace(family, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), F.lit(""))
    fraud = F.count_if(F.col(LABEL) == 1)
    return (tables.joined(spark, data_dir, "train", [LABEL])
            .groupBy(F.col("DeviceType").alias("device_type"), family.alias("device_family"))
            .agg(F.count(F.lit(1)).alias("n"), fraud.alias("n_fraud"), (fraud / F.count(F.lit(1))).alias("fraud_rate")))


DEVICE_FRAUD_RATES_SQL = r"""
WITH t AS (SELECT DISTINCT TransactionID, isFraud FROM txn_train), i AS (SELECT DISTINCT * FROM id_train),
     j AS (SELECT i.DeviceType AS device_type, t.isFraud AS y,
                  nullif(trim(regexp_replace(lower(i.DeviceInfo), '( build/|/|;).*', '', 's'), E' \t\r\n'), '') AS device_family
           FROM t LEFT JOIN i ON t.TransactionID = i.TransactionID)
SELECT device_type, device_family, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS n_fraud,
       count(*) FILTER (WHERE y = 1) / count(*) AS fraud_rate
FROM j GROUP BY device_type, device_family
"""
