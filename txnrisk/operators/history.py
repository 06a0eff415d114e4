"""What an entity did shortly before each of its events.

Events are added up per entity and second first, so the work depends on how many
seconds an entity was active in, not on how often.  Time is cut into pieces as
long as the span looked back on.  What lies within the span before a moment is
then the piece so far and the end of the piece before, both running sums over
one piece: even the busiest entity is spread over as many tasks as it has pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recent_activity(events: DataFrame, entity: str, time: str, amount: str, span: int) -> DataFrame:
    """(entity, time, n_recent, amount_recent, since_last): one row for each entity and second with events.

    n_recent and amount_recent cover the entity's events from ``span`` seconds
    before up to, but not at, that second; since_last is the time since its last
    event before it, NULL for the first.  ``time`` is in whole seconds.
    """
    moments = events.groupBy(F.col(entity).alias("entity"), F.col(time).alias("at")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount"))
    none = [F.lit(0).cast("long").alias("n_left"), F.lit(0.0).alias("amount_left")]
    own = moments.select("entity", "at", "n", "amount", *none, F.lit(True).alias("own"))
    # An event still counts at the moments of the next piece up to span seconds later.
    left = moments.select("entity", (F.col("at") + span).alias("at"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("amount"),
                          F.col("n").alias("n_left"), F.col("amount").alias("amount_left"), F.lit(False).alias("own"))
    both = own.unionByName(left).withColumn("piece", F.floor(F.col("at") / span))
    piece = Window.partitionBy("entity", "piece")
    before = piece.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    still = piece.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = both.select(
        "entity", "piece", "at", "own",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) + F.sum("n_left").over(still)).alias("n_recent"),
        (F.coalesce(F.sum("amount").over(before), F.lit(0.0)) + F.sum("amount_left").over(still)).alias("amount_recent"),
        F.max(F.when(F.col("own"), F.col("at"))).over(before).alias("last")).where("own")
    # The last event before each piece; one row for each entity and piece.
    pieces = moments.groupBy("entity", F.floor(F.col("at") / span).alias("piece")).agg(F.max("at").alias("end"))
    earlier = pieces.select("entity", "piece", F.lag("end").over(Window.partitionBy("entity").orderBy("piece")).alias("earlier"))
    return sums.join(earlier, ["entity", "piece"]).select(
        F.col("entity").alias(entity), F.col("at").alias(time), "n_recent", "amount_recent",
        (F.col("at") - F.coalesce("last", "earlier")).alias("since_last"))
