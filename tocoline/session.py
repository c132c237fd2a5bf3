"""Session settings the message rules depend on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the JSON rules need: duplicate keys keep their last value (as the
# producers' JSON library does), timestamps are read and bucketed in UTC.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the message rules rely on; returns the session."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getCheckpointDir(),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables; also set as the
    SparkContext checkpoint directory so ``DataFrame.checkpoint`` can use it.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a folder in the system temporary
    directory; on a cluster a missing setting is an error, because machine-local
    folders do not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = _configured_checkpoint_dir(spark)
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write"
            )
        base = tempfile.mkdtemp(prefix="tocoline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh path for one run's tables and stream checkpoints, under
    :func:`checkpoint_root`. Spark's writers create the folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The JVM, the Hadoop file system of ``path``, and ``path`` as its path object."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, found = file_system(spark, path)
    return bool(fs.exists(found))
