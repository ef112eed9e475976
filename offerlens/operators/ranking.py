"""Distributed global ranks.

A window with ORDER BY and no PARTITION BY runs in a single task.  Here the
rows are range-partitioned on the order key instead, numbered inside each
partition, and shifted by the sizes of the partitions before them.  The
per-partition sizes form a table with one row per partition, the only part
that is combined in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import materialize, new_work_dir, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def row_number_global(df: DataFrame, order_cols, name: str = "row_number", num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in ``order_cols`` order.

    Rows equal on ``order_cols`` receive consecutive positions in an
    unspecified order, so callers order by a unique key.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    # Written once so the partition sizes and the rows agree on partition ids
    # and positions, even if the range partitioning were computed again.
    ranged = materialize(ranged, new_work_dir(df.sparkSession, "row_number"))
    sizes = ranged.groupBy("_part").agg((F.max("_local") + 1).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    ranked = ranged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def dense_codes(df: DataFrame, col: str, name: str) -> DataFrame:
    """Map each distinct value of ``col`` to its 0-based rank among sorted distinct values.

    Returns a (value, rank) table with one row per distinct value; join it
    back to encode a column.
    """
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return row_number_global(distinct, [col], name)


def running_totals(df: DataFrame, group_cols, order_col: str, value_cols, descending: bool = True,
                   num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` within each group, in ``order_col``
    order, plus each group's grand totals (columns ``cum_<v>`` and ``total_<v>``).

    Rows are range-partitioned on (group, order), so a group of any size is
    spread over consecutive partitions; the partitioned rows are written to
    the shared work folder once and both passes read that copy.  Running sums are computed inside
    each (partition, group) slice, then shifted by the totals of the same
    group's earlier partitions, taken from a table with one row per
    (partition, group).  ``order_col`` must be unique within a group.
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    keys = [F.col(c) for c in group_cols]
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *keys, order).withColumn("_part", F.spark_partition_id())
    # Written once so both branches below see the same partition ids, even
    # if the range partitioning were computed again.
    ranged = materialize(ranged, new_work_dir(df.sparkSession, "running_totals"))
    slice_window = Window.partitionBy("_part", *group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(slice_window).alias(f"_local_{v}") for v in value_cols])
    slices = ranged.groupBy("_part", *group_cols).agg(*[F.sum(v).alias(f"_slice_{v}") for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = slices.select(
        "_part",
        *group_cols,
        *[F.coalesce(F.sum(f"_slice_{v}").over(earlier), F.lit(0)).alias(f"_offset_{v}") for v in value_cols],
        *[F.sum(f"_slice_{v}").over(whole).alias(f"total_{v}") for v in value_cols],
    )
    joined = local.join(offsets, ["_part", *group_cols])
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{v}") + F.col(f"_offset_{v}")).alias(f"cum_{v}") for v in value_cols],
        *[F.col(f"total_{v}") for v in value_cols],
    )


def previous_rows(df: DataFrame, group_cols, order_cols, value_cols, num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``prev_<v>``: each value in the row before, by ``order_cols`` within the group; null in the first.

    Rows are range-partitioned and written as in :func:`running_totals`.  Only the
    last row of each (partition, group) is carried over to the next partition.
    """
    order = [F.col(c) for c in order_cols]
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *group_cols, *order).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, new_work_dir(df.sparkSession, "previous_rows"))
    row = F.struct(*value_cols)
    within = Window.partitionBy("_part", *group_cols).orderBy(*order)
    local = ranged.withColumn("_before", F.lag(row).over(within))
    ends = ranged.groupBy("_part", *group_cols).agg(F.max_by(row, F.struct(*order_cols)).alias("_end"))
    carried = ends.select("_part", *group_cols, F.lag("_end").over(Window.partitionBy(*group_cols).orderBy("_part")).alias("_carried"))
    before = F.coalesce("_before", "_carried")
    joined = local.join(carried, ["_part", *group_cols])
    return joined.select(*df.columns, *[before[v].alias(f"prev_{v}") for v in value_cols])
