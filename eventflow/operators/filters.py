"""Generic row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_multiples(df: DataFrame, column: str, of: int = 2) -> DataFrame:
    """Rows whose integer ``column`` is a non-null multiple of ``of``."""
    if of == 0:
        raise ValueError("of must be non-zero")
    return df.where(F.col(column).isNotNull() & (F.pmod(F.col(column), F.lit(of)) == 0))
