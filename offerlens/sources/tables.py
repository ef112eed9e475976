"""Readers for the landed Parquet tables.

Each reader selects the columns it needs so the Parquet scan prunes the
rest; filters written downstream reach the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.schema import OFFER_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_offers(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """The ``offer_snapshots`` table, all eleven columns unless told otherwise."""
    return read_table(spark, base_dir, "offer_snapshots", columns or OFFER_COLUMNS)


def read_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``scored_offers`` table: classifier output on held-out rows."""
    return read_table(
        spark, base_dir, "scored_offers", ["row_id", "model_name", "label", "prediction", "probability"]
    )


def read_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``offer_csv_lines`` table: delivered CSV files, one row per line."""
    return read_table(spark, base_dir, "offer_csv_lines", ["line_id", "file_name", "line_no", "line"])
