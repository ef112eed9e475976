"""Versioned tables that streaming micro-batches write into.

A table lives under ``root`` as one folder per version, ``v<batch id>``;
each write goes to a new attempt folder inside it, and a write is
committed when its ``_SUCCESS`` marker exists.  Batch b reads the newest
committed version older than b, merges its rows in and writes version b.
A batch replayed after a failure writes another attempt of the same
version from the same inputs; readers take one committed attempt per
version, so the result is exactly-once and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed_attempts(spark: SparkSession, root: str, prefix: str) -> dict:
    """{number: committed attempt path} for folders ``<prefix><number>`` under ``root``."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return {}
    jvm = spark.sparkContext._jvm
    found = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (name.startswith(prefix) and name[len(prefix):].isdigit()):
            continue
        attempts = sorted(
            a.getPath().toString()
            for a in fs.listStatus(status.getPath())
            if a.getPath().getName().startswith("attempt-")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if attempts:
            found[int(name[len(prefix):])] = attempts[-1]
    return found


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions under ``root``, oldest first."""
    return sorted(_committed_attempts(spark, root, "v"))


def read_before(spark: SparkSession, root: str, version: int, schema) -> DataFrame:
    """The newest committed version older than ``version`` (empty if none)."""
    found = _committed_attempts(spark, root, "v")
    older = [v for v in found if v < version]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[max(older)])


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed version, or an empty table of ``schema``."""
    found = _committed_attempts(spark, root, "v")
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[max(found)])


def replace_by_key(current: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with the same key (nulls equal)."""
    cond = [current[k].eqNullSafe(updates[k]) for k in keys]
    kept = current.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write one version as a new attempt folder; returns its path."""
    path = f"{root}/v{version}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt of that batch."""
    df.write.mode("errorifexists").parquet(f"{root}/batch{batch_id}/attempt-{uuid.uuid4().hex[:12]}")


def read_appended(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows written by ``append_batch``: one committed attempt per batch."""
    found = _committed_attempts(spark, root, "batch")
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[found[b] for b in sorted(found)])


def _day_slices(spark: SparkSession, root: str, before: int | None = None) -> dict:
    """{day text: folder} of the newest committed slice of each day.

    A day-partitioned table is written per batch as ``batch<id>/attempt-*/
    day=<yyyy-mm-dd>``; the newest batch that wrote a day holds that day.
    """
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    newest = {}
    for batch_id, attempt in sorted(_committed_attempts(spark, root, "batch").items()):
        if before is not None and batch_id >= before:
            continue
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(attempt)):
            name = st.getPath().getName()
            if name.startswith("day="):
                newest[name[4:]] = st.getPath().toString()
    return newest


def read_days(spark: SparkSession, root: str, schema, days=None, before: int | None = None) -> DataFrame:
    """The newest committed slices of ``days`` (all days when None) before batch ``before``."""
    slices = _day_slices(spark, root, before)
    wanted = [slices[d] for d in sorted(slices) if days is None or d in days]
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*wanted)


def write_days(df: DataFrame, root: str, batch_id: int, day_col: str) -> None:
    """Write a batch's new slices, one folder per day, as a new attempt.

    A day's rows are brought together first: otherwise each task would write a file for each day.
    """
    out = df.withColumn("day", df[day_col].cast("string")).drop(day_col)
    out.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(f"{root}/batch{batch_id}/attempt-{uuid.uuid4().hex[:12]}")
