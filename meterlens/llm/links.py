"""Connected classes of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.session import fresh_path


def connected_classes(links: DataFrame) -> DataFrame:
    """Per node of the links (``a``, ``b``): ``node`` and ``class_id``, the smallest node it is connected with.

    Alternately ties every node's larger and smaller neighbours to its smallest one, which
    halves distances, until each class is a star around its smallest node.  Each pass is
    written out, so a lost executor costs one pass at most.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    before = None
    while True:
        # larger neighbours move to the smallest neighbour
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # smaller neighbours move to the smallest one
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        path = fresh_path(spark, "classes")
        moved.where("u <> v").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("bigint")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("class_id"))
    return stars.unionByName(stars.select(F.col("class_id").alias("node"), "class_id").distinct())
