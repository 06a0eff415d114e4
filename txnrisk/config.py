"""Session-level helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings that suit this library's jobs on a cluster; callers apply them when
# building their session.  AQE coalesces small shuffles and splits skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_LOCAL_FALLBACK: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, bundles and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when it is unset and the
    session runs in local mode does it fall back to a fresh temporary folder;
    on a cluster an unset checkpoint folder is an error, because executors
    cannot share a machine-local folder.  A path without a scheme may be a
    shared mount, so it is taken as the cluster names it.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    key = id(sc._jsc)
    if key in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[key]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="txnrisk-")
    sc.setCheckpointDir(os.path.join(base, "checkpoints"))
    _LOCAL_FALLBACK[key] = base
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    work_dir(spark)


def scoped_path(spark: SparkSession, kind: str, *parts: str) -> str:
    """A stable folder under the work folder for ``kind``, keyed by ``parts``."""
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{kind}/{digest}"
