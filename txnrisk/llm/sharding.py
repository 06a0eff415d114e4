"""Shards of bounded size by extendible hashing.

Every row has a 63-bit hash of its key.  A shard is a prefix of hash bits, and
the directory lists the prefixes in use.  A prefix whose rows exceed the byte
limit is replaced by its two extensions; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_BITS = 63
STEP_BITS = 9


def _prefix(bits: int, column: str = "hash"):
    return F.shiftright(column, HASH_BITS - bits)


def shard_directory(rows: DataFrame, limit: int) -> DataFrame:
    """Prefixes whose rows fit ``limit`` bytes: depth, prefix, n_rows, n_bytes.

    ``rows`` has hash and size.  Only prefixes that are still too large are
    counted again, on STEP_BITS more bits.  A single row, or rows of one hash,
    larger than the limit get a shard of their own.
    """
    done, start, open_rows = None, 0, rows
    while True:
        end = min(start + STEP_BITS, HASH_BITS)
        sizes = (open_rows.groupBy(_prefix(end).alias("fine"))
                 .agg(F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes")).checkpoint())
        level = None
        for depth in range(start, end + 1):
            fits = (F.col("n_bytes") <= limit) | (F.col("n_rows") == 1) | F.lit(depth == HASH_BITS)
            sums = (sizes.groupBy(F.shiftright("fine", end - depth).alias("prefix"))
                    .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"))
                    .select(F.lit(depth).alias("depth"), "prefix", "n_rows", "n_bytes", fits.alias("fits")))
            level = sums if level is None else level.unionByName(sums)
        # A prefix is a shard if it fits and the next shorter one does not.
        parents = level.where(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        shards = level.where("fits")
        inner = shards.where(F.col("depth") > start).join(
            parents.withColumnRenamed("depth", "d"), (F.col("depth") == F.col("d")) & (F.shiftright("prefix", 1) == F.col("parent")), "left_semi")
        found = shards.where(F.col("depth") == start).unionByName(inner).drop("fits") if start == 0 else inner.drop("fits")
        done = found if done is None else done.unionByName(found)
        large = level.where((F.col("depth") == end) & ~F.col("fits")).select("prefix")
        if end == HASH_BITS or large.isEmpty():
            return done
        open_rows = open_rows.join(large, _prefix(end) == F.col("prefix"), "left_semi")
        start = end


def assign_shards(table: DataFrame, key: str, size, limit: int) -> DataFrame:
    """One row for each row of ``table``: key, n_bytes, shard (its hash bits), depth, shard_bytes.

    Rows that repeat a key are numbered, and the number is part of what is
    hashed, so that no key is too frequent to be divided.  A null key is a key
    like others; a null size counts as 0.  An empty table gives no rows.
    """
    counted = (table.select(F.col(key).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
               .groupBy("key", "size").agg(F.count("*").alias("copies")))
    rows = (counted.select("key", "size", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .withColumn("hash", F.expr("shiftrightunsigned(xxhash64(key, size, copy), 1)")))
    directory = shard_directory(rows, limit).checkpoint()
    depths = [r[0] for r in directory.select("depth").distinct().collect()]  # at most 64
    # Each row belongs to the one depth at which its prefix is in the directory.
    tries = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in sorted(depths)]) if depths else F.array()
    if not depths:
        return rows.selectExpr(f"key AS `{key}`", "size AS n_bytes", "'' AS shard", "0 AS depth", "size AS shard_bytes")
    return (rows.withColumn("at", F.explode(tries)).select("key", "size", "at.*")
            .join(directory, ["depth", "prefix"])
            .select(F.col("key").alias(key), F.col("size").alias("n_bytes"),
                    F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2), F.col("depth"), F.lit("0"))).alias("shard"),
                    "depth", F.col("n_bytes").alias("shard_bytes")))
