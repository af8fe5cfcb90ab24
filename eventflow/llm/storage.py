"""Written intermediate tables and bounded Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventflow.session import fresh_dir

ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint storage and read again.

    Later steps read it instead of computing it again, also after executors are lost, and the
    planner knows its size. ``batch_rows`` bounds the rows that Python steps hold while writing.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    before = spark.conf.get(ROWS)
    if batch_rows:
        spark.conf.set(ROWS, str(batch_rows))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(ROWS, before)
    return spark.read.schema(df.schema).parquet(path)
