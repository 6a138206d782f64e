"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins at run
# time: a join side measured small becomes a broadcast, and an oversized
# partition of a skewed join key is split across tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "ledgerlens") -> SparkSession:
    """A local session for command-line runs and tests."""
    spark = (SparkSession.builder.master(master).appName(app)
             .config("spark.sql.shuffle.partitions", str(partitions))
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and the master is local, as in tests, a fresh
    local folder is made and registered. On a cluster a machine-local folder
    would not be visible to other executors, so the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's intermediate or output tables, under the checkpoint folder.

    The folder is removed when the Spark application ends.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/ledgerlens/{purpose}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def stored(df: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """Write a table once to shared storage, with a folder for each value of the columns ``folders``, and read it back.

    Later steps then start from its files: they survive lost executors, and
    their measured size lets joins choose a broadcast only where it is small.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, purpose)}/table"
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
