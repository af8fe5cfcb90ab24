"""Assign rows to weighted or uniform options, reproducibly from a row id.

Weighted: options in ascending id order take half-open ranges of width ``weight`` on a
running sum; ``u = h(seed, id) mod total`` picks the option whose range holds u. Weight 0
is never drawn. Weights are checked (no negative weight, positive total) before drawing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.functions.draws import hash_draw, uniform_int


def option_ranges(options: DataFrame, id_col: str, weight_col: str) -> tuple[DataFrame, int, int]:
    """Options with ``lo``/``hi`` range bounds, plus (total weight, option count).

    Runs one small aggregate to validate the weights; rejects a negative weight or a
    zero total before anything is drawn.
    """
    stats = options.agg(F.sum(weight_col).alias("total"), F.min(weight_col).alias("low"),
                        F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0 or stats["total"] is None or stats["total"] <= 0:
        raise ValueError("weighted options need a positive total weight")
    if stats["low"] < 0:
        raise ValueError("weighted options cannot have a negative weight")
    # Running sums over the option table: ordered by id, one row per option.
    running = Window.orderBy(id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = options.withColumn("hi", F.sum(F.col(weight_col).cast("bigint")).over(running))
    ranged = ranged.withColumn("lo", F.col("hi") - F.col(weight_col)).where(F.col(weight_col) > 0)
    return ranged, int(stats["total"]), int(stats["n"])


def assign_weighted(rows: DataFrame, options: DataFrame, row_id: str, seed: str,
                    id_col: str = "id", weight_col: str = "weight") -> DataFrame:
    """Each row joined to one option drawn with probability weight / total."""
    ranged, total, n = option_ranges(options, id_col, weight_col)
    drawn = rows.withColumn("_u", F.pmod(hash_draw(seed, F.col(row_id)), F.lit(total)))
    in_range = (F.col("_u") >= F.col("lo")) & (F.col("_u") < F.col("hi"))
    # Each option is listed under every bucket that its range touches. With buckets of width
    # total / n that is about 2n rows, and a row is compared with the options of its bucket only.
    width = max(1, -(-total // n))
    listed = ranged.withColumn("_b", F.explode(F.sequence(
        F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width))))
    joined = (drawn.withColumn("_b", F.floor(F.col("_u") / width))
              .join(listed, "_b").where(in_range).drop("_b"))
    return joined.drop("_u", "lo", "hi")


def assign_uniform(rows: DataFrame, row_id: str, seed: str, n: int, name: str) -> DataFrame:
    """Add column ``name``: an INT uniform in 1..n drawn from the row id."""
    return rows.withColumn(name, uniform_int(seed, F.col(row_id), n))
