"""Where jobs put what they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor sees the same files and a lost executor loses nothing.
Only a local session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="revlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of the job ``name``."""
    return f"{work_root(spark)}/revlake/{name}-{uuid.uuid4().hex}"


def fresh_name(prefix: str) -> str:
    """A new table name for one run of a publishing job."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder once and read back, for results that are used more than once."""
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
