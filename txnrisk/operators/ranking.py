"""Ordered cumulative sums per group, without a hot group in any task.

Exact medians and rank-sum ROC areas need, for every distinct value of a
group, how much weight lies at or below it.  A window partitioned by the group
would put a whole group (a whole column, a whole model) into one task.  Here
the value table is range-partitioned on (group, value) instead, so one group
spreads over many balanced partitions; each partition's per-group totals (a
table of at most partitions + groups rows, as groups lie side by side) give the offsets, and a pass over
each sorted partition adds the running sums.
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cumulative_sums(df: DataFrame, group_col: str | list[str], order_col: str | list[Column], weight_cols: list[str],
                    num_partitions: int | None = None, descending: bool = False) -> DataFrame:
    """Add ``cum_<w>``: the sum of ``w`` over rows of the same group whose order
    value is at or before this row's (inclusive), for each weight column.

    ``df`` must hold one row per (group, order value): collapse ties first,
    which also removes any hot key.  Order values must not be NULL.  With
    ``descending`` the order runs from the largest value down; sort columns
    in place of a name bring their own directions.
    """
    if isinstance(group_col, list):
        if len(group_col) != 1:
            raise ValueError("cumulative_sums takes one group column")
        group_col = group_col[0]
    spark = df.sparkSession
    from txnrisk.config import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if isinstance(order_col, str):
        order_col = [F.col(order_col).desc() if descending else F.col(order_col).asc()]
    keys = [F.col(group_col).asc(), *order_col]
    # Reliable checkpoint: the partition layout must be identical when the
    # offsets are computed and when the running sums are added.
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)

    totals = (ranged.groupBy(F.spark_partition_id().alias("__pid"), group_col)
              .agg(*[F.sum(w).alias(w) for w in weight_cols]))
    offsets: dict[tuple, list[float]] = {}
    running: dict[object, list[float]] = {}
    for row in sorted(totals.collect(), key=lambda r: r["__pid"]):
        g = row[group_col]
        before = running.get(g, [0] * len(weight_cols))
        offsets[(row["__pid"], g)] = list(before)
        running[g] = [b + (row[w] or 0) for b, w in zip(before, weight_cols)]

    cum_names = [f"cum_{w}" for w in weight_cols]
    schema = T.StructType(list(ranged.schema.fields) + [
        T.StructField(c, ranged.schema[w].dataType, True) for c, w in zip(cum_names, weight_cols)])
    zero = [0] * len(weight_cols)

    def add_running(batches):
        pid = TaskContext.get().partitionId()
        carry: dict[object, list] = {}
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{c: pdf[w] for c, w in zip(cum_names, weight_cols)})
                continue
            g = pdf[group_col]
            w = pdf[weight_cols].fillna(0)
            within = w.groupby(g.to_numpy(), sort=False).cumsum().to_numpy()
            firsts = g.drop_duplicates().tolist()
            base = pd.DataFrame([carry.get(x, offsets.get((pid, x), zero)) for x in firsts],
                                index=firsts, columns=weight_cols)
            cum = pd.DataFrame(within + base.reindex(g.to_numpy()).to_numpy(), columns=weight_cols)
            last = cum.groupby(g.to_numpy(), sort=False).last()
            for x, vals in zip(last.index, last.to_numpy().tolist()):
                carry[x] = vals
            out = {c: cum[w_].to_numpy() for c, w_ in zip(cum_names, weight_cols)}
            yield pdf.assign(**out)

    return ranged.mapInPandas(add_running, schema)


def value_at_share(df: DataFrame, column: str, numerator: int, denominator: int):
    """The smallest value with at least this share of all non-NULL values at or below it, equal ones counted
    each time; None without values.  The share is a fraction, so the rank is exact."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.lit(0).alias("all"), F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ranked = cumulative_sums(counts, "all", "value", ["n"])
    total = ranked.agg(F.max("cum_n")).first()[0] or 0
    rank = -(-total * numerator // denominator)
    return ranked.where(F.col("cum_n") >= rank).agg(F.min("value")).first()[0]
