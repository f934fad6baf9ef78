"""Session helpers: a sensible local session for tests and tools, and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import SparkSession

from tillroll.sources.table_log import WHOLE, TableLog

# Configuration keys read by the jobs that write tables.
OUTPUT_DIR_CONF = "spark.tillroll.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "tillroll", cpus: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session configured like the jobs expect: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        # Skips capturing the Python call site of every DataFrame call (error context only),
        # which otherwise costs a JVM round trip per call while plans are built.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode session
    without the setting (tests, a laptop) gets a fresh folder of its own.
    """
    path = _conf(spark, CHECKPOINT_DIR_CONF)
    if path is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        path = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
        spark.conf.set(CHECKPOINT_DIR_CONF, path)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def _job_folder(spark: SparkSession, name: str) -> str:
    base = _conf(spark, OUTPUT_DIR_CONF) or os.path.join(checkpoint_dir(spark), "outputs")
    return os.path.join(base, name)


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a writing job.

    Runs of a job lie side by side in ``<spark.tillroll.outputDir>/<name>``, or below the
    checkpoint folder without that setting, and sort by time. A run never touches what
    an earlier one wrote; :func:`latest_output` finds the newest.
    """
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(_job_folder(spark, name), f"run-{started}-{uuid.uuid4().hex[:6]}")


def published_dir(spark: SparkSession, name: str) -> str:
    """The fixed place of the published table ``name``; read it with :class:`tillroll.sources.table_log.TableLog`."""
    return os.path.join(_job_folder(spark, "published"), name)


def latest_output(spark: SparkSession, name: str, table: str) -> str | None:
    """The newest complete copy of ``table`` that job ``name`` wrote: the published one, or else a path within a run."""
    log = TableLog(spark, published_dir(spark, os.path.join(name, table)))
    version = log.newest()
    if version and WHOLE in version.parts:
        return log.paths(version)[0]
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(_job_folder(spark, name), "run-*", table, "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((str(x.getPath().getParent()) for x in found or ()), default=None)


def resumed_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a streaming job keeps its progress on ``source``: the same on every run."""
    return os.path.join(_job_folder(spark, name), f"stream-{sha256(source.encode()).hexdigest()[:16]}")
