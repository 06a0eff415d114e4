"""Continuous jobs over arriving log and request rows.

Each job reads its table as a file stream, drops repeated ids with streaming
de-duplication (the seen ids live in the checkpointed state store, so a copy
is dropped however late it arrives), and writes through ``foreachBatch`` to
per-batch folders.  A batch that is replayed after a failure overwrites its
own folder, so restarts neither lose nor repeat rows.  Nothing is windowed:
late rows count like any other.

State grows with the number of distinct ids; on a cluster use the RocksDB
state store (see ``txnrisk.config.RECOMMENDED_CONF``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import scoped_path
from txnrisk.operators import monitor
from txnrisk.sources import tables


def stream_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return scoped_path(spark, "streams", data_dir, name)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def _source(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: its folder of part files, or, for a
    table stored as one file, the file's folder filtered to that file name."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def score_requests_stream(spark: SparkSession, bundle, source_path: str, folder: str,
                          max_files: int | None = None):
    """Start scoring JSON request bodies arriving under ``source_path``.

    Returns the started query; scored rows are appended under
    ``folder/scored`` and rejected requests under ``folder/rejected``, one
    sub-folder per micro-batch.
    """
    from txnrisk.plans.scoring import score_request_batch

    src = _source(spark, source_path, max_files).select("request_id", "body").dropDuplicates(["request_id"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        score_request_batch(batch.sparkSession, bundle, batch, f"{folder}/out/batch={batch_id}")

    return (src.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def scored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """All scored rows appended by :func:`score_requests_stream`."""
    return spark.read.option("basePath", f"{folder}/out").parquet(f"{folder}/out/batch=*/scored") \
        .select("request_id", "TransactionID", "fraud_probability", "fraud")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table as a stream and return every scored row so far.

    Each saved bundle has its own stream folder, so a new model scores all
    requests anew instead of adding to an earlier model's rows."""
    from txnrisk.plans.training import fraud_bundle
    bundle = fraud_bundle(spark, data_dir)
    folder = stream_folder(spark, data_dir, f"score_requests {bundle.version}")
    _run(score_requests_stream(spark, bundle, tables.table_path(data_dir, "score_requests"), folder))
    return scored_requests(spark, folder)


def _histogram_aggs(value: str, bounds: list[float]) -> list:
    v = F.col(value)
    aggs = [F.count(v).alias("total"), F.sum(v).alias("sum")]
    return aggs + [F.count_if(v <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]


def _latest_rows(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The newest row per key across the per-batch update folders."""
    rows = spark.read.option("basePath", f"{folder}/out").parquet(f"{folder}/out/batch=*")
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys + ["batch"]]),
                                              F.col("batch")).alias("r"))
    return latest.select(*keys, "r.*")


def _histogram_rows(wide: DataFrame, keys: list[str], bounds: list[float], extra: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"b{i}").alias("n"))
                        for i, b in enumerate(bounds)])
    return wide.select(*keys, "total", "sum", *extra, F.inline(entries)).select(
        *keys, "le", F.col("n").cast("bigint").alias("n"), F.col("total").cast("bigint").alias("total"),
        F.coalesce(F.col("sum"), F.lit(0.0)).cast("double").alias("sum"), *extra)


def _updates_query(agg: DataFrame, folder: str):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/out/batch={batch_id}")
    return (agg.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())


def request_metrics_query(spark: SparkSession, source_path: str, folder: str, max_files: int | None = None):
    """Start maintaining per-endpoint request counts and latency buckets."""
    src = _source(spark, source_path, max_files).dropDuplicates(["request_id"])
    agg = src.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"),
                                      *_histogram_aggs("latency_s", monitor.DEFAULT_LATENCY_BOUNDS))
    return _updates_query(agg, folder)


def request_metrics(spark: SparkSession, folder: str) -> DataFrame:
    wide = _latest_rows(spark, folder, ["endpoint"]).filter(F.col("total") > 0)
    return _histogram_rows(wide, ["endpoint"], monitor.DEFAULT_LATENCY_BOUNDS, ["requests"])


def request_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts and latency histograms per endpoint, maintained as a stream."""
    folder = stream_folder(spark, data_dir, "request_metrics")
    _run(request_metrics_query(spark, tables.table_path(data_dir, "request_log"), folder))
    return request_metrics(spark, folder)


def score_histogram_query(spark: SparkSession, source_path: str, folder: str, max_files: int | None = None):
    """Start maintaining the served fraud-probability histogram."""
    src = _source(spark, source_path, max_files).dropDuplicates(["log_id"])
    agg = src.groupBy(F.lit(0).alias("__all")).agg(*_histogram_aggs("fraud_probability", monitor.PROBABILITY_BOUNDS))
    return _updates_query(agg, folder)


def score_histogram_rows(spark: SparkSession, folder: str) -> DataFrame:
    counts = _latest_rows(spark, folder, ["__all"])
    # An empty log still has all buckets, with nothing in them.
    wide = spark.range(1).join(counts, F.col("id") == F.col("__all"), "left").fillna(0)
    return _histogram_rows(wide, [], monitor.PROBABILITY_BOUNDS, [])


def score_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served fraud-probability histogram, maintained as a stream."""
    folder = stream_folder(spark, data_dir, "score_histogram")
    _run(score_histogram_query(spark, tables.table_path(data_dir, "prediction_log"), folder))
    return score_histogram_rows(spark, folder)
