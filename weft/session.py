"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage, and is read as is. Only a local
    session without it gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="weft-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for a job's tables and stream checkpoints, under the checkpoint root.

    ``parts`` (for example the input folder) are hashed into the name, so reruns over
    the same input reuse the same folder and runs over other inputs never collide.
    """
    tag = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12] if parts else "default"
    return f"{checkpoint_root(spark)}/weft/{job}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; an error of the storage is raised, not taken for an absence."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(hadoop_path)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; past the bound the frame is
    returned unhinted and Spark (with adaptive execution) picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
