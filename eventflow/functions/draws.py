"""Reproducible draws from a row id, independent of partitioning.

``h(seed, id)`` is the first 8 hex digits of MD5 of the UTF-8 text ``seed + ':' + id``
(id in decimal), read as an unsigned integer. Each drawn column uses its own seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_draw(seed: str, row_id: Column) -> Column:
    """BIGINT in [0, 2**32): the seeded hash of ``row_id``."""
    digest = F.md5(F.concat(F.lit(seed + ":"), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform_int(seed: str, row_id: Column, n: int) -> Column:
    """INT uniform in 1..n from the seeded hash."""
    if n <= 0:
        raise ValueError("n must be positive")
    return (F.pmod(hash_draw(seed, row_id), F.lit(n)) + 1).cast("int")
