"""Running totals over a whole table, without bringing it into one task."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.session import fresh_dir


def running_total(rows: DataFrame, order_by: list[str], value: str, name: str = "total") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to this one in the order of ``order_by``.

    Rows are dealt into ranges of the order, sorted, numbered and written down, so that they stay as they
    are. From then on their number is their order, and columns that only the order needed are not read again.
    Each range is summed by itself, and then shifted by the total of the ranges before it. Only
    those totals, one for each range, are ordered in one task. Rows that tie take the order in
    which they come; make the order unique if that matters.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "ranges")
    ranged = (rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
              .withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
               .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(name, F.sum(value).over(inside)).join(offsets, "_range")
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_range", "_row", "_offset"))


def open_at_once(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(at, n): how many different keys have a span open at each moment, one row for each moment at which that changes.

    A span is open from ``start`` to just before ``end``; spans that end where or before they start are left
    out. Spans of one key may overlap and count once.
    """
    some = spans.where(F.col(start) < F.col(end))
    steps = some.select(F.col(key).alias("key"), F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).cast("long").alias("step")),
        F.struct(F.col(end).alias("at"), F.lit(-1).cast("long").alias("step")))).alias("s")).select("key", "s.at", "s.step")
    # A key's steps add up to zero, so one running total over all keys begins at zero for each of them. Steps of
    # one key at one moment may come in any order: their changes add up to the change from before the first to after the last.
    spans_open = running_total(steps, ["key", "at"], "step", "open")
    changes = spans_open.select("at", F.expr("int(open > 0) - int(open - step > 0)").cast("long").alias("change")).where("change != 0")
    changed = changes.groupBy("at").agg(F.sum("change").alias("change")).where("change != 0")
    return running_total(changed, ["at"], "change", "n").select("at", "n")
