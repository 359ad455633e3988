"""Access to the Parquet tables of a data folder and to the job's work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, fitted models and stream checkpoints live here so
    that every executor, and a restarted job, can see them.  The same folder
    backs ``DataFrame.checkpoint``: when the setting was given after the
    session started, the context is pointed at it here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if root and not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = context_dir
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/featurekiln/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing a shuffle) and lets later passes read only the columns
    they need.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created itself, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


# Every executor holds a broadcast table whole.
BROADCAST_MAX_BYTES = 64 << 20


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its values take at most ``max_bytes`` as text, else as is.

    The table is checkpointed first (in spark.checkpoint.dir), so measuring it
    does not compute it twice and a join reads it from the checkpoint.
    Beyond the bound the join stays a shuffle join, where adaptive execution
    splits skewed keys.
    """
    work_root(df.sparkSession)
    small = df.checkpoint(eager=True)
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small artifact (one line, model-sized) as exactly one file at ``path``, replacing it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_small_text``."""
    rows = spark.read.option("wholetext", "true").text(path).collect()
    return rows[0]["value"] if rows else ""
