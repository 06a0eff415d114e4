"""How far the columns of two tables are apart in their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import sql_unpivot
from txnrisk.operators.ranking import cumulative_sums


def _value_counts(first: DataFrame, second: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """(column, value, a, b): how often each value occurs in either table, without NULL and NaN."""
    sides = [df.selectExpr(f"{number} AS side", sql_unpivot(columns, kind)) for number, df in enumerate((first, second))]
    value = F.col("value")
    there = value.isNotNull() & ~F.isnan(value) if kind == "double" else value.isNotNull()
    return sides[0].unionByName(sides[1]).where(there).groupBy("column", "value").agg(
        F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b"))


def distribution_distances(first: DataFrame, second: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """(column, role, null_share_first, null_share_second, distance) for each column.

    NULL and NaN are missing values; distance is between the others.  For
    numbers it is the largest difference between the shares of values up to any
    number (Kolmogorov-Smirnov); both tables are ranked together once.  For text
    it is half the summed difference of every value's share (total variation).
    It is NULL if either table has no value, as the shares are for an empty table.
    """
    spark = first.sparkSession
    rows = [df.count() for df in (first, second)]
    found = spark.createDataFrame([], "column string, distance double, n_a long, n_b long")
    for columns, kind in ((numeric, "double"), (text, "string")):
        if not columns:
            continue
        counts = _value_counts(first, second, columns, kind)
        if kind == "double":
            counts = cumulative_sums(counts, "column", "value", ["a", "b"])
        # One row for each column.
        totals = F.broadcast(counts.groupBy("column").agg(F.sum("a").alias("n_a"), F.sum("b").alias("n_b")))
        a, b = ("cum_a", "cum_b") if kind == "double" else ("a", "b")
        apart = F.abs(F.try_divide(F.col(a), F.col("n_a")) - F.try_divide(F.col(b), F.col("n_b")))
        distance = F.max(apart) if kind == "double" else F.sum(apart) / 2
        found = found.unionByName(counts.join(totals, "column").groupBy("column").agg(
            F.when(distance > 1, 1.0).otherwise(distance).alias("distance"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b")))
    roles = spark.createDataFrame([(c, "numeric") for c in numeric] + [(c, "categorical") for c in text], "column string, role string")
    missing = [F.try_divide(F.lit(n) - F.coalesce(c, F.lit(0)), F.lit(n)) for n, c in zip(rows, ("n_a", "n_b"), strict=True)]
    return roles.join(found, "column", "left").select(
        "column", "role", missing[0].alias("null_share_first"), missing[1].alias("null_share_second"), "distance")
