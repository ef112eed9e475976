"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate tables that cut a long lineage (iterative jobs) or that a job
must leave behind (sinks, checkpoints of streams) live under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by every
executor, so a table written there survives the loss of the executor that
wrote it.  Each call gets a fresh sub-folder, so nothing here ever removes
or overwrites a path it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_made: set[str] = set()  # the folders that new_work_dir named in this process


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or set on the session's context.

    Raises when neither is set: any folder chosen here could be local to one
    machine, where the other executors cannot read it.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that the driver and all executors share, "
            "or call spark.sparkContext.setCheckpointDir"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    folder = f"{checkpoint_root(spark)}/offerlens/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(folder)
    return folder


def drop_work_dir(spark: SparkSession, folder: str) -> None:
    """Remove a folder of :func:`new_work_dir` whose tables nothing reads any more, to free shared storage early."""
    if folder not in _made:
        raise ValueError(f"not a work folder of this run: {folder}")
    _made.remove(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    release_shuffles(spark)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it keeps until the driver collects garbage."""
    spark._jvm.System.gc()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Cuts the lineage and the optimizer's size estimates of iterative plans;
    unlike a local checkpoint the copy lives on shared storage.
    """
    df.write.mode("errorifexists").parquet(path)
    # The schema is known, so reading back needs no footer inference.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitions."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
