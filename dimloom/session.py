"""Session helpers: a tuned local session and the shared scratch folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``.  On a cluster that setting names shared storage; it
is only set here when the session has none, as in tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: How much of a table a Python task is handed at once.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "dimloom") -> SparkSession:
    """Return a local session with the settings the library expects."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python tasks in batches of a few megabytes, unless the session has a limit of its own.

    Spark counts rows first: thousands of whole texts make one batch, which an
    executor holds several times over outside its heap, for each task.
    """
    if _BATCH_BYTES[0] not in spark.conf.getAll:
        spark.conf.set(*_BATCH_BYTES)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the scratch root for one run's written tables."""
    return f"{scratch_root(spark)}/dimloom/{name}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
