"""A search index: for each word, the ascending ids of the records that hold it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def postings(records: DataFrame, text: str = "topic") -> DataFrame:
    """(word, ids) over ``records`` (id, ``text``). Words are the pieces between single spaces, compared exactly."""
    words = F.array_distinct(F.filter(F.split(text, " "), lambda w: w != ""))
    return (records.select("id", F.explode(words).alias("word"))
            .groupBy("word").agg(F.array_sort(F.collect_set("id")).alias("ids")))


def merge_postings(index: DataFrame | None, old: DataFrame, new: DataFrame, text: str = "topic") -> DataFrame:
    """``index`` after the ``old`` records were replaced by the ``new`` ones.

    Only the words of these records are worked out; their ids leave and join the lists of the index.
    """
    added = postings(new, text)
    if index is None:
        return added
    none = F.array().cast("array<bigint>")
    gone = postings(old, text).withColumnRenamed("ids", "gone")
    merged = (index.join(added.withColumnRenamed("ids", "added"), "word", "full").join(gone, "word", "left")
              .select("word", *[F.coalesce(c, none).alias(c) for c in ("ids", "added", "gone")]))
    ids = F.array_sort(F.array_union(F.array_except("ids", "gone"), "added"))
    return merged.select("word", ids.alias("ids")).where(F.size("ids") > 0)
