"""Message streams: Kafka topics and socket lines, read and written as DataFrames.

The Kafka source and sink need the ``spark-sql-kafka`` connector on the classpath; the
socket source is built in. Records keep Kafka's column layout (topic, partition, offset,
timestamp, timestampType, key, value), so jobs written against it also run over a table
of stored messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_COLUMNS = ("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")


def kafka_records(spark: SparkSession, servers: str, topics: str | list[str],
                  starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Streaming DataFrame of the records of ``topics`` (Kafka column layout)."""
    topic_list = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic_list)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Streaming DataFrame of UTF-8 lines from a TCP peer: ``line`` and ``arrived_at``."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", "true").load())
    return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("arrived_at"))


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write a ``value`` column (and ``key`` if present) as messages to one topic."""
    cols = [F.col("value").cast("string").alias("value")]
    if "key" in messages.columns:
        cols.append(F.col("key"))
    (messages.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
