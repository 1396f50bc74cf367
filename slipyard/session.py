"""Session helpers: where jobs may write their own intermediate and output data.

On a cluster every executor must see the same folder, so jobs write under the
shared folder the session names as its checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  Only a local
session with none configured falls back to a fresh local folder.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="slipyard-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs need a folder on shared storage "
        "that every executor can read and write"
    )


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/slipyard/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back, for results used more than once."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local Python I/O can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value rather than by import.

    Functions that run inside tasks (Arrow mappers, pandas UDFs, state
    functions) then need only PySpark, pandas and PyArrow on the workers, so a
    session works whether or not this package is installed on every executor.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
