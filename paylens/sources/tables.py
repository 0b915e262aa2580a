"""Parquet tables: the input tables a data folder holds and the stored clean table."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.cleaning import from_stored_names, to_stored_names
from paylens.session import work_dir


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; a missing table is an error.

    A table stored as one small file is read by a single task. Setting
    ``paylens.read.partitions`` on the session deals its rows to so many; by
    default nothing is shuffled.
    """
    table, parts = spark.read.parquet(table_path(data_dir, name)), spark.conf.get("paylens.read.partitions", None)
    return table.repartition(int(parts)) if parts else table


def store_clean_table(clean: DataFrame, path: str, replace: bool = False) -> None:
    """Write the clean table with its stored flag names.

    With ``replace`` an earlier table at ``path`` is replaced; otherwise an
    existing ``path`` is an error, so nothing a caller stored is removed
    unless asked.
    """
    to_stored_names(clean).write.mode("overwrite" if replace else "errorifexists").parquet(path)


def load_clean_table(spark: SparkSession, path: str, working_names: bool = True) -> DataFrame:
    """Read the whole stored clean table, flags under working names by default."""
    df = spark.read.parquet(path)
    return from_stored_names(df) if working_names else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, in the file system that it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def new_version(path: str) -> str:
    """Where to write the next version of what is kept at ``path``. Earlier versions
    stay, so readers always find a whole one; :func:`newest_version` names it."""
    return f"{path.rstrip('/')}/version={time.time_ns()}"


def place_for(spark: SparkSession, path: str | None, name: str) -> str:
    """Where a job writes its ``name`` (a table, snapshot or export): the next version at the
    caller's ``path``, or without one a new folder."""
    return new_version(path or f"{work_dir(spark, name)}/{name}")


def newest_version(spark: SparkSession, path: str, last_part: str = "") -> str:
    """The newest version at ``path`` that was written to its end. ``last_part``
    is the folder inside a version that is written last, if it has several."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("version=")]
    end = f"{last_part}/_SUCCESS" if last_part else "_SUCCESS"
    whole = [p for p in found if files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, end))]
    if not whole:
        raise FileNotFoundError(f"no complete version in {path}")
    return max(whole, key=lambda p: p.getName()).toString()
