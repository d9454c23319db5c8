"""Session and storage-location helpers."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Spark settings the jobs are written for.  ANSI mode stays on (the Spark 4
#: default); every division in the library goes through ``try_divide``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # universes of listings are a few MB; broadcast them, shuffle anything larger
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def build_session(app_name: str = "marketframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so spark-submit decides.  The
    checkpoint folder comes from the cluster's ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Where jobs keep their tables when the caller names no folder.

    ``spark.marketframe.storage`` wins; otherwise the shared checkpoint
    folder.  A local session may fall back to Spark's table warehouse folder; on
    a cluster that could be a folder of the driver's machine, so one of the two
    settings is required there.
    """
    value = spark.conf.get("spark.marketframe.storage", None)
    if value:
        return value
    ckpt = checkpoint_root(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/marketframe"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.marketframe.storage or spark.checkpoint.dir to a shared folder")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketframe"


def source_key(source: str) -> str:
    """A stable folder name for one source folder's derived tables."""
    path = source.rstrip("/")
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    base = "".join(c if c.isalnum() or c in "._-" else "_" for c in os.path.basename(path))
    return f"{base or 'source'}-{digest}"


def job_root(spark: SparkSession, source: str, job: str) -> str:
    """Storage folder of one job over one source folder."""
    return f"{storage_root(spark)}/{source_key(source)}/{job}"
