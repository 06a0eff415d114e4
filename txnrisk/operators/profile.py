"""Profiling aggregates: shapes, class balance, summaries and NULL profiles.

Each profile is a single aggregation pass (partial aggregation on the map
side, one small shuffle), however many columns the table has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions.columns import quote_name, sql_str, sql_unpivot
from txnrisk.operators.schema import NUMERIC_TYPES


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, n_null, n_rows, null_ratio) for the given columns, in one pass.

    NaN is a value, not NULL.  null_ratio is NULL for an empty table.
    """
    columns = list(df.columns) if columns is None else columns
    wide = df.selectExpr("count(1) AS __n", *[f"count({quote_name(c)}) AS __c{i}" for i, c in enumerate(columns)])
    entries = ", ".join(f"named_struct('column', {sql_str(c)}, 'pos', {i}, 'n_present', __c{i})"
                        for i, c in enumerate(columns))
    return (wide.selectExpr("__n AS n_rows", f"inline(array({entries}))")
            .select("column", "pos", (F.col("n_rows") - F.col("n_present")).alias("n_null"), "n_rows",
                    F.try_divide(F.col("n_rows") - F.col("n_present"), F.col("n_rows")).cast("double")
                    .alias("null_ratio")))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, n, mean, stddev, min, max) as doubles for each column.

    NULLs are ignored; NaN is a value above every number, so it becomes the
    max and turns mean and stddev into NaN.  stddev is the sample standard
    deviation, NULL when fewer than two values.  The wide table is unpivoted
    into (column, value) inside each task and aggregated by column, so the
    work stays one pass with partial aggregation however wide the table is.
    """
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column string, n bigint, mean double, stddev double, min double, max double")
    long = df.selectExpr(sql_unpivot(columns, "double"))
    out = long.groupBy("column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
    # Columns with no rows at all still get a row (n = 0, NULL elsewhere).
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (names.join(out, "column", "left")
            .select("column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "mean", "stddev", "min", "max"))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def class_balance(df: DataFrame, label: str, key: str) -> DataFrame:
    """Distinct keys per label value (a NULL label forms its own row)."""
    return df.groupBy(label).agg(F.count_distinct(key).alias("n"))


def shape(df: DataFrame, name: str, distinct_key: str | None = None, joined: bool = False) -> DataFrame:
    """(name, n_rows, n_distinct, n_cols) of one table in a single aggregation.

    ``distinct_key`` names a key whose equal rows are known to be whole copies,
    so distinct rows are counted as distinct keys instead of hashing every
    column.  For joined tables every row is distinct by construction.
    """
    if joined:
        distinct = F.count(F.lit(1))
    elif distinct_key is not None:
        distinct = F.count_distinct(distinct_key)
    else:
        distinct = None
    n_cols = F.lit(len(df.columns)).cast("int").alias("n_cols")
    if distinct is not None:
        return df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("n_rows"),
                      distinct.alias("n_distinct"), n_cols)
    # Group on every column (NULLs and NaNs compare equal), keeping each
    # group's size: one shuffle gives both the stored and the distinct count.
    groups = df.groupBy(*[F.col(quote_name(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("__k"))
    return groups.agg(F.lit(name).alias("name"), F.coalesce(F.sum("__k"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_distinct"), n_cols)


def missing_rows(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Rows whose ``column`` is NULL (NaN does not match); keeps ``keep`` and the column as ``value``."""
    return df.filter(F.col(quote_name(column)).isNull()).select(
        *keep, F.col(quote_name(column)).alias("value"))
