"""File sinks and file readers (CSV and Parquet folders).

CSV output always carries a header and replaces earlier output; CSV input
is read under a declared schema unless inference is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Options that make a CSV round trip lossless: quote every text field that
# needs it, double inner quotes, keep outer spaces, write microseconds, and
# write an empty field only for a null string (an empty string gets quotes).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "nullValue": "",
}

# On write an empty string is quoted (""), so it stays apart from a null.
# A file that may hold line feeds is read by one task, so its size is bounded.
_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "maxRecordsPerFile": "1000000"}


def write_csv(df: DataFrame, path: str, replace: bool = False, compression: str = "gzip") -> str:
    """Write ``df`` as a CSV folder with a header line, by default compressed to spare shared storage.

    Fails if ``path`` exists unless ``replace`` is set; callers replace only
    folders they created themselves in the same run.
    """
    df.write.mode("overwrite" if replace else "errorifexists").options(**_WRITE_OPTIONS, compression=compression).csv(path)
    return path


# On read a quoted empty field first becomes this marker, then an empty
# string again; an unquoted empty field is null.
_EMPTY_MARKER = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder with a header under a declared schema (no inference).

    Nulls come back null and empty strings come back empty.
    """
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARKER)
        .option("multiLine", "true")  # texts may hold line feeds
        .option("lineSep", "\n")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = F.when(c == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with their header and let the reader infer column types.

    Inference costs an extra pass over the files; production reads should
    declare a schema instead.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("escape", '"')
        .option("multiLine", "false")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to a new folder (fails if ``path`` exists)."""
    df.write.mode("errorifexists").parquet(path)
    return path
