"""Streaming jobs over offer files as they land, and over delivered CSV files.

Every job reads its source folder with a declared schema, processes what
has arrived (``availableNow``), records progress in its checkpoint folder
and returns the table it maintains.  Running a job again with the same
checkpoint resumes after the last committed micro-batch: files already
processed are not read again, and a replayed batch rewrites its own output
instead of appending twice.

* ``enrich_stream``: enriched offers appended through the exactly-once
  file sink.
* ``hotel_counts_stream``: running counts per hotel kept in Spark's state
  store; changed keys are upserted into a versioned table.
* ``best_offers_stream``: each batch's best offers merged into the table by
  key (larger discount wins, lowest code on ties -- an idempotent merge),
  rewriting only the snapshot days the batch touches.
* ``daily_lowest_price_stream``: late rows go to a side table; on-time rows
  update per-(hotel, snapshot day) counts and minimum prices; a day is
  marked closed once arrivals have passed its deadline.
* ``csv_ingest_stream``: whole delivered files, parsed and split into typed
  offers and a quarantine.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.operators import offers as offer_ops
from offerlens.operators.profiles import top_k
from offerlens.schema import BEST_OFFER_KEY, BEST_OFFER_SCHEMA, INGESTED_SCHEMA, OFFER_SCHEMA, VALID_CODES
from offerlens.sources import csv_lines
from offerlens.streaming import tables

ALLOWED_DAYS = 2
# What one micro-batch reads at most, in bytes.  Deliveries are small and many, so a limit
# on their number would make the batches, and their fixed cost, grow with the feed.
OFFER_BATCH = 512 * 1024 * 1024
CSV_BATCH = 256 * 1024 * 1024


def offer_stream(spark: SparkSession, source_dir: str, batch_bytes: int = OFFER_BATCH) -> DataFrame:
    """Offer files (Parquet, offer schema) in arrival order, as many per batch as ``batch_bytes`` allow."""
    return (
        spark.readStream.schema(OFFER_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def enrich_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append enriched offers to a Parquet table as files arrive."""
    enriched = offer_ops.enrich(offer_stream(spark, source_dir))
    _run(enriched.writeStream.format("parquet").option("path", sink_dir).outputMode("append"), checkpoint_dir)
    return spark.read.schema(enriched.schema).parquet(sink_dir)


COUNT_SCHEMA = T.StructType([T.StructField("hotel_name", T.StringType()), T.StructField("n", T.LongType())])
TOP_SCHEMA = T.StructType(
    [T.StructField("rank", T.IntegerType()), T.StructField("hotel_name", T.StringType()), T.StructField("n", T.LongType())]
)


def hotel_counts_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, k: int = 150
) -> tuple[DataFrame, DataFrame]:
    """Running offer counts per hotel (null name counts 0) and the current top k.

    Counts live in the state store; each batch's changed keys replace their
    rows in the counts table, and the top k is recomputed from it.
    """
    counts = offer_stream(spark, source_dir).groupBy("hotel_name").agg(F.count("hotel_name").alias("n"))
    counts_root, top_root = f"{table_dir}/counts", f"{table_dir}/top"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = tables.read_before(spark, counts_root, batch_id, COUNT_SCHEMA)
        merged = tables.replace_by_key(current, batch.select("hotel_name", "n"), ["hotel_name"])
        path = tables.write_version(merged, counts_root, batch_id)
        tables.write_version(top_k(spark.read.parquet(path), "hotel_name", k), top_root, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir)
    return tables.read_latest(spark, counts_root, COUNT_SCHEMA), tables.read_latest(spark, top_root, TOP_SCHEMA)


def best_offers_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep the best-offers table current: merge each batch's best offers by key.

    The table is sliced by snapshot day; a batch rewrites only the days it
    touches (read the newest slice of each such day, merge, write new
    slices), so a batch costs the size of its days, not of the table.
    """
    enriched = offer_ops.enrich(offer_stream(spark, source_dir))
    day = F.to_date("snapshot_date")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch_best = offer_ops.best_offers(batch).cache()
        # The days one micro-batch touches: a short list, bounded by its rows.
        days = {str(r[0]) for r in batch_best.select(day).distinct().collect()}
        current = tables.read_days(spark, table_dir, BEST_OFFER_SCHEMA, days, before=batch_id)
        # A key that the batch lacks keeps its row, so one merge updates, adds and keeps.
        merged = offer_ops.merge_best_offers(current, batch_best)
        tables.write_days(merged.withColumn("_day", day), table_dir, batch_id, "_day")
        batch_best.unpersist()

    _run(enriched.writeStream.foreachBatch(merge), checkpoint_dir)
    return tables.read_days(spark, table_dir, BEST_OFFER_SCHEMA)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("hotel_name", T.StringType()),
        T.StructField("snapshot_day", T.DateType()),
        T.StructField("offers", T.LongType()),
        T.StructField("lowest_price", T.DoubleType()),
        T.StructField("closed", T.BooleanType()),
    ]
)
LATE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("snapshot_date", T.TimestampNTZType()),
        T.StructField("snapshot_day", T.DateType()),
        T.StructField("checkin_date", T.DateType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("discount_code", T.IntegerType()),
        T.StructField("discount_price", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("delay_hours", T.DoubleType()),
    ]
)
PROGRESS_SCHEMA = T.StructType([T.StructField("max_loaded_at", T.TimestampNTZType())])


def daily_lowest_price_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, allowed_days: int = ALLOWED_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Per hotel and snapshot day: on-time offers with a valid code and their lowest price.

    A row is on time when it lands before midnight ``allowed_days + 1`` days
    after its snapshot day; later rows go to the side table and never change
    the result.  The table is sliced by snapshot day and a batch rewrites
    only the days it touches.  A day is closed (can no longer change) once
    some arrival has passed its deadline; ``closed`` is derived from the
    newest arrival seen, recorded per batch.
    """
    daily_root, late_root, progress_root = f"{table_dir}/daily", f"{table_dir}/late", f"{table_dir}/progress"
    rows = offer_stream(spark, source_dir)
    day = F.to_date("snapshot_date")
    stored = T.StructType([f for f in DAILY_SCHEMA.fields if f.name != "closed"])

    def process(batch: DataFrame, batch_id: int) -> None:
        deadline = F.date_add(day, allowed_days + 1).cast("timestamp_ntz")
        tables.append_batch(offer_ops.late_arrivals(batch, allowed_days), late_root, batch_id)
        on_time = batch.where(
            (F.col("loaded_at") < deadline) & F.col("hotel_name").isNotNull() & F.col("discount_code").isin(*VALID_CODES)
        )
        partial = on_time.groupBy("hotel_name", day.alias("snapshot_day")).agg(
            F.count(F.lit(1)).alias("offers"), F.min("discount_price").alias("lowest_price")
        ).cache()
        progress = tables.read_before(spark, progress_root, batch_id, PROGRESS_SCHEMA)
        seen = progress.unionByName(batch.agg(F.max("loaded_at").alias("max_loaded_at"))).agg(
            F.max("max_loaded_at").alias("max_loaded_at")
        )
        tables.write_version(seen, progress_root, batch_id)
        # The days one micro-batch touches: a short list, bounded by its rows.
        days = {str(r[0]) for r in partial.select("snapshot_day").distinct().collect()}
        current = tables.read_days(spark, daily_root, stored, days, before=batch_id)
        merged = (
            current.unionByName(partial)
            .groupBy("hotel_name", "snapshot_day")
            .agg(F.sum("offers").alias("offers"), F.min("lowest_price").alias("lowest_price"))
        )
        tables.write_days(merged.withColumn("_day", F.col("snapshot_day")), daily_root, batch_id, "_day")
        partial.unpersist()

    _run(rows.writeStream.foreachBatch(process), checkpoint_dir)
    horizon_row = tables.read_latest(spark, progress_root, PROGRESS_SCHEMA).first()
    horizon = horizon_row[0] if horizon_row else None
    horizon_ts = F.lit(horizon.isoformat(sep=" ") if horizon else None).cast("timestamp_ntz")
    closed = horizon_ts >= F.date_add("snapshot_day", allowed_days + 1).cast("timestamp_ntz")
    daily = tables.read_days(spark, daily_root, stored).withColumn("closed", F.coalesce(closed, F.lit(False)))
    return daily, tables.read_appended(spark, late_root, LATE_SCHEMA)


def csv_file_stream(spark: SparkSession, source_dir: str, batch_bytes: int = CSV_BATCH) -> DataFrame:
    """Delivered CSV files as (file_name relative to ``source_dir``, content).

    Each file is read whole (one row per file), so its lines keep their
    numbers; a delivered file is bounded by what one crawl run writes.
    """
    base = source_dir.rstrip("/").split("/")[-1]
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxBytesPerTrigger", batch_bytes)
        .option("recursiveFileLookup", "true")
        .load(source_dir)
    )
    name = F.regexp_replace(F.col("_metadata.file_path"), "^.*?/" + re.escape(base) + "/", "")
    return files.select(name.alias("file_name"), F.col("value").alias("content"))


def csv_ingest_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Typed offers and quarantined lines of every delivered file, each file once."""
    offers_root, quarantine_root = f"{table_dir}/offers", f"{table_dir}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = csv_lines.classify_lines(csv_lines.file_lines(batch)).cache()
        tables.append_batch(csv_lines.valid_rows(classified), offers_root, batch_id)
        tables.append_batch(csv_lines.rejected_rows(classified), quarantine_root, batch_id)
        classified.unpersist()

    _run(csv_file_stream(spark, source_dir).writeStream.foreachBatch(process), checkpoint_dir)
    quarantine_schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return (
        tables.read_appended(spark, offers_root, INGESTED_SCHEMA),
        tables.read_appended(spark, quarantine_root, quarantine_schema),
    )
