"""Working folders for jobs that write intermediate tables or stream state.

Jobs keep such files under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage that every
executor and the driver can reach. Only a local session may run without one;
it then gets a fresh temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh temporary one for a local session without it."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job on a cluster")
    root = tempfile.mkdtemp(prefix="obsframe-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under the checkpoint folder and return a DataFrame reading it.

    For a small intermediate result (say, one row per city and year) that a
    job uses in several branches: without it every branch would recompute it
    from the readings. Writing a table computes it exactly once (a reliable
    RDD checkpoint would compute it a second time to save it), the files
    live in shared storage that survives a lost executor, and the returned
    plan no longer carries the lineage back to the scans.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def finished_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a pattern that Spark wrote to the end, which it marks with a ``_SUCCESS`` file."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().toString() for status in found or [])
