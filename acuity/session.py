"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that persist models, checkpoints or output tables without an explicit
path put them under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local session with that setting unset gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app: str = "acuity",
                  shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A single-JVM session sized for tests and benchmarks on one machine."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")     # plans of finished queries fill the heap of long sessions
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local sessions."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster session")
        current = tempfile.mkdtemp(prefix="acuity-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, for outputs a job owns."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "acuity", *parts])


def location_tag(location: str) -> str:
    """A short stable name for an input location, so outputs of different inputs never mix."""
    name = os.path.basename(location.rstrip("/")) or "root"
    digest = hashlib.sha1(location.encode()).hexdigest()[:10]
    return f"{name}-{digest}"
