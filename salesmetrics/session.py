"""Spark session settings and the shared working folder.

Jobs that persist intermediate results (checkpoints, round-trip files,
catalog-independent outputs) write under the folder named by the
``spark.checkpoint.dir`` setting, which on a cluster must be a location
every executor can reach (HDFS, S3, ABFS, a shared mount).  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Streaming state (de-duplication keys) lives in RocksDB, off the JVM heap.  A micro-batch stores its changes
# only, and keys aren't looked up once more to count them.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings every session of this library should carry.  AQE re-plans joins and
# partition counts at run time; skew-join splitting protects the joins on the
# heavily skewed customer key; UTC keeps day and hour boundaries stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    **STATE_STORE,
}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# About half a million invoice lines.
SHUFFLE_INPUT_BYTES = 8 << 20
# Rows take 15 times as much memory while they are grouped as in a compressed file or shuffle.
TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "salesmetrics", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests, with a private scratch folder."""
    scratch = tempfile.mkdtemp(prefix="salesmetrics-")
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.default.parallelism", str(cores))
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.extraJavaOptions",
                       f"-Dderby.system.home={os.path.join(scratch, 'derby')}"))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset on a
    local session a private temporary folder is created and registered; on a
    cluster the setting is required, because a machine-local folder would not
    be visible to other executors and would not survive their loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = os.path.join(tempfile.mkdtemp(prefix="salesmetrics-"), "checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and lets several later passes share one
    computation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_once(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but with a size that joins know: few rows are broadcast, not the other side shuffled."""
    path = new_output_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fit_shuffles(spark: SparkSession, path: str, bytes_per_partition: int = SHUFFLE_INPUT_BYTES) -> None:
    """Let the session's shuffles have a partition for every ``bytes_per_partition`` stored at ``path``.

    With a fixed number of partitions, the memory of a task grows with the
    tables.  This raises the number that adaptive execution starts from, which
    joins small partitions again, and never lowers it.  With it come the sizes
    in ``TASK_SIZES``, unless the session has its own.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    size = place.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(place).getLength()
    present = spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if -(-size // bytes_per_partition) > int(present):
        spark.conf.set(INITIAL_PARTITIONS, str(-(-size // bytes_per_partition)))
        set_missing(spark, TASK_SIZES)


def set_missing(spark: SparkSession, settings: dict[str, str]) -> None:
    """Give the session those of ``settings`` that it has no value of its own for."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store Spark reaches; an unreachable store is an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
