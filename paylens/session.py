"""Session helpers: a tuned local session for tools and tests, and the shared
work folder that jobs write their stored tables, snapshots and checkpoints to."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; a cluster sets the same keys in its defaults.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Lets Spark decode GBK snapshot files itself instead of through Python.
    "spark.sql.legacy.javaCharsets": "true",
    # Keyed stream state (one flag per distinct text) grows with the data; RocksDB
    # keeps it on local disk instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "paylens") -> SparkSession:
    """A local session for command-line runs and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a scratch one only when the
    session runs in local mode and none is configured."""
    d = checkpoint_dir(spark)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir() or d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    d = tempfile.mkdtemp(prefix="paylens-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, inside the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/paylens-work/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint location and read back,
    so that later passes read the stored rows instead of working them out again."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so Python workers can run them
    without the package being installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
