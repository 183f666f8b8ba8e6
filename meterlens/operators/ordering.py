"""Dense positions inside groups without sending a whole group to one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group in a
single task, which stalls when one building or upload holds a large share of
all rows.  Here the rows are range-partitioned on (group, order) keys instead,
so a hot group spreads over many tasks.  Each row gets its index inside its
range partition from ``monotonically_increasing_id``; a table with one row per
partition turns those into global indexes, and a group's position is its
global index minus the index of the group's first row.

The tagged rows are written once as a table in the shared working folder
before they are used twice, so both uses see the same partition boundaries
and the lineage stays short if an executor is lost.  (A plain RDD checkpoint
would compute the rows twice: once for the action, once for the write.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.session import fresh_path

_LOCAL_BITS = 33


def with_group_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                         name: str = "position", size_name: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its group in ``order_cols`` order.

    With ``size_name`` the group's row count is added too.  Group keys must not be null.

    Rows that tie on every order column get consecutive positions in an
    arbitrary order, which is only observable if they differ elsewhere.
    """
    spark = df.sparkSession
    keys = [*group_cols, *order_cols]
    path = fresh_path(spark, "positions")
    (df.repartitionByRange(*keys)
     .sortWithinPartitions(*keys)
     .withColumn("_seq", F.monotonically_increasing_id())
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    part = F.shiftright(F.col("_seq"), _LOCAL_BITS)
    local = F.col("_seq").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per range partition: its size bound is the partition count.
    per_part = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_base"))
    indexed = (tagged.join(F.broadcast(offsets), part == F.col("_part"))
               .withColumn("_global", F.col("_base") + local)
               .drop("_part", "_base"))
    first = indexed.groupBy(*group_cols).agg(F.min("_global").alias("_first"),
                                             F.count(F.lit(1)).alias("_size"))
    out = (indexed.join(first, group_cols)
           .withColumn(name, F.col("_global") - F.col("_first")))
    if size_name:
        out = out.withColumn(size_name, F.col("_size"))
    return out.drop("_seq", "_global", "_first", "_size")
