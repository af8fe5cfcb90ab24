"""Jobs over typed ad clicks (``adclick_log``), city options (``cities``) and the message
topics (``kafka_messages``, in the column layout of a Kafka source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.functions.clicks import (
    encode_line,
    encode_reject_reason,
    message_text,
    parse_click_fields,
)
from eventflow.functions.epoch import timestamp_from_millis, utc_date_from_millis
from eventflow.operators.filters import keep_multiples
from eventflow.operators.assign import assign_uniform, assign_weighted
from eventflow.session import fresh_dir
from eventflow.sources.messages import write_kafka
from eventflow.sources.tables import read_table

CLICK_COLUMNS = ("click_id", "ts_ms", "area", "city", "user_id", "ad_id")
AD_TOPIC = "adclick"
TEXT_TOPIC = "textline"


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adclick_log")


def _cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kafka_messages")


def _click_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct click ids; replayed clicks share one."""
    return _clicks(spark, data_dir).select("click_id").distinct()


# -- typed clicks ------------------------------------------------------------------------

def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Add ``reject`` (reason or null) and ``line`` (the encoded click for accepted rows)."""
    c = [F.col(name) for name in ("ts_ms", "area", "city", "user_id", "ad_id")]
    reason = encode_reject_reason(*c)
    return clicks.withColumn("reject", reason).withColumn(
        "line", F.when(reason.isNull(), encode_line(*c)))


def encode_click_lines(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Encode clicks as 'ts_ms area city user_id ad_id' lines; rejects are set aside.

    Rows with a null field or a space inside area or city are written with their reason
    to ``rejects_dir`` (default: a new folder below the checkpoint root). Returns
    click_id, line of accepted rows.
    """
    rejects_dir = rejects_dir or fresh_dir(spark, "click-encode-rejects")
    encoded = encode_clicks(_clicks(spark, data_dir))
    (encoded.where(F.col("reject").isNotNull()).drop("line")
     .write.mode("errorifexists").parquet(rejects_dir))
    return encoded.where(F.col("reject").isNull()).select("click_id", "line")


def ad_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyless messages the publish job sends: one ``value`` line per accepted click."""
    encoded = encode_clicks(_clicks(spark, data_dir))
    return encoded.where(F.col("reject").isNull()).select(F.col("line").alias("value"))


def publish_ad_clicks(spark: SparkSession, data_dir: str, servers: str, topic: str) -> DataFrame:
    """Whole publish job: encode clicks and write each line as a keyless Kafka message."""
    messages = ad_click_messages(spark, data_dir)
    write_kafka(messages, servers, topic)
    return messages


def weighted_city_assignment(spark: SparkSession, data_dir: str, seed: str = "city") -> DataFrame:
    """One city per distinct click id, drawn by weight: click_id, city_id, city_name, area."""
    drawn = assign_weighted(_click_ids(spark, data_dir), _cities(spark, data_dir), "click_id",
                            seed, id_col="city_id", weight_col="weight")
    return drawn.select("click_id", "city_id", "city_name", "area")


def uniform_id_assignment(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """A user and an ad uniform in 1..n per distinct click id."""
    ids = _click_ids(spark, data_dir)
    ids = assign_uniform(ids, "click_id", "user", n, "user_id")
    return assign_uniform(ids, "click_id", "ad", n, "ad_id")


def mock_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in click lines as the simulator makes them: weighted city, uniform user and ad.

    One line per distinct click id with a time; lines whose city or area holds a space
    are rejected.
    """
    base = (_clicks(spark, data_dir).where(F.col("ts_ms").isNotNull())
            .select("click_id", "ts_ms").distinct())
    drawn = assign_weighted(base, _cities(spark, data_dir), "click_id", "city",
                            id_col="city_id", weight_col="weight")
    drawn = assign_uniform(drawn, "click_id", "user", 6, "user")
    drawn = assign_uniform(drawn, "click_id", "ad", 6, "ad")
    ok = ~(F.col("city_name").contains(" ") | F.col("area").contains(" "))
    return drawn.where(ok).select("click_id", encode_line(
        F.col("ts_ms"), F.col("area"), F.col("city_name"), F.col("user"), F.col("ad")).alias("line"))


def weighted_assignment_check(spark: SparkSession, data_dir: str, seed: str = "city") -> DataFrame:
    """Per city: configured share and the share the weighted draw gave the distinct clicks."""
    cities = _cities(spark, data_dir)
    drawn = assign_weighted(_click_ids(spark, data_dir), cities, "click_id", seed,
                            id_col="city_id", weight_col="weight")
    counts = drawn.groupBy("city_id").agg(F.count(F.lit(1)).alias("drawn"))
    # One row per option from here on, so the whole-table sums below are small.
    everything = Window.partitionBy()
    per_city = (cities.select("city_id", "weight").join(counts, "city_id", "left")
                .withColumn("drawn", F.coalesce(F.col("drawn"), F.lit(0))))
    return per_city.select(
        "city_id", "weight",
        (F.col("weight") / F.sum("weight").over(everything)).cast("double").alias("expected_share"),
        (F.col("drawn") / F.sum("drawn").over(everything)).cast("double").alias("drawn_share"))


def even_ad_filter(spark: SparkSession, data_dir: str, of: int = 2) -> DataFrame:
    """Click rows whose ad id is a multiple of ``of``; null ad ids drop."""
    return keep_multiples(_clicks(spark, data_dir), "ad_id", of)


def adclick_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per click id: a replayed click repeats its whole row, so any copy serves."""
    return _clicks(spark, data_dir).dropDuplicates(["click_id"]).select(*CLICK_COLUMNS)


def approx_distinct_users_per_ad(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per ad: exact clicks (replays included) and HyperLogLog++ distinct users."""
    return (_clicks(spark, data_dir).where(F.col("ad_id").isNotNull()).groupBy("ad_id")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.approx_count_distinct("user_id", rsd).alias("users")))


# -- message topics ----------------------------------------------------------------------

def message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, partition, offset and the value as UTF-8 text; key and metadata dropped."""
    return _messages(spark, data_dir).select(
        "topic", "partition", "offset", message_text(F.col("value")).alias("value"))


def kafka_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, messages, null values, last timestamp."""
    return _messages(spark, data_dir).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.max("timestamp").alias("last_timestamp"))


def dedup_retries(messages: DataFrame) -> DataFrame:
    """Keep the smallest offset of each (partition, key, value, timestamp) group of copies.

    Grouping keys compare nulls as equal and bytes exactly; ``min`` combines map-side.
    """
    return (messages.groupBy("partition", "key", "value", "timestamp")
            .agg(F.min("offset").alias("offset")))


def ad_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-click messages without producer retries: partition, offset, timestamp, key, value."""
    ads = _messages(spark, data_dir).where(F.col("topic") == AD_TOPIC)
    return dedup_retries(ads).select("partition", "offset", "timestamp", "key", "value")


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Add ``click`` (typed fields struct, or null for a malformed message)."""
    return messages.withColumn("click", parse_click_fields(F.col("value")))


def _typed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("click").isNotNull()).select(
        "partition", "offset", "click.ts_ms", "click.area", "click.city", "click.user_id",
        "click.ad_id", timestamp_from_millis(F.col("click.ts_ms")).alias("event_time"), "timestamp")


def ad_click_parse(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed clicks from the click topic; malformed messages go to a quarantine table.

    Writes rejected messages (partition, offset, timestamp, raw value) to
    ``quarantine_dir`` (default: a new folder under the checkpoint root).
    """
    quarantine_dir = quarantine_dir or fresh_dir(spark, "click-quarantine")
    parsed = parse_clicks(_messages(spark, data_dir).where(F.col("topic") == AD_TOPIC))
    (parsed.where(F.col("click").isNull()).select("partition", "offset", "timestamp", "value")
     .write.mode("errorifexists").parquet(quarantine_dir))
    return _typed(parsed)


def _accepted_unique_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    ads = _messages(spark, data_dir).where(F.col("topic") == AD_TOPIC)
    return _typed(parse_clicks(dedup_retries(ads)))


def ad_clicks_per_area_city_ad_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily click counts per area, city and ad, retries dropped, day in UTC."""
    clicks = _accepted_unique_clicks(spark, data_dir)
    return (clicks.groupBy(utc_date_from_millis(F.col("ts_ms")).alias("day"), "area", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("clicks")))


def top_ads_per_area(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most-clicked ads per area and day; ties by ad id.

    Counts are aggregated first, so the ranking window sees one row per (day, area, ad).
    """
    clicks = _accepted_unique_clicks(spark, data_dir)
    counts = (clicks.groupBy(utc_date_from_millis(F.col("ts_ms")).alias("day"), "area", "ad_id")
              .agg(F.count(F.lit(1)).alias("clicks")))
    order = Window.partitionBy("day", "area").orderBy(F.col("clicks").desc(), F.col("ad_id").asc())
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "area", "rank", "ad_id", "clicks"))


# ----------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB), used by the tests to state what the jobs above return.

def _h_sql(seed: str, col: str) -> str:
    return f"('0x' || substr(md5('{seed}:' || CAST({col} AS VARCHAR)), 1, 8))::BIGINT"


_ACCEPTED_CLICKS_SQL = """
FROM adclick_log WHERE ts_ms IS NOT NULL AND area IS NOT NULL AND city IS NOT NULL
  AND user_id IS NOT NULL AND ad_id IS NOT NULL
  AND NOT contains(area, ' ') AND NOT contains(city, ' ')
"""

ENCODE_CLICK_LINES_SQL = f"""
SELECT click_id, concat_ws(' ', ts_ms, area, city, user_id, ad_id) AS line {_ACCEPTED_CLICKS_SQL}
"""

AD_CLICK_PUBLISH_SQL = f"""
SELECT concat_ws(' ', ts_ms, area, city, user_id, ad_id) AS value {_ACCEPTED_CLICKS_SQL}
"""

UNIFORM_ID_ASSIGNMENT_SQL = f"""
SELECT click_id, CAST(1 + {_h_sql('user', 'click_id')} % 6 AS INTEGER) AS user_id,
       CAST(1 + {_h_sql('ad', 'click_id')} % 6 AS INTEGER) AS ad_id
FROM (SELECT DISTINCT click_id FROM adclick_log)
"""

_CITY_RANGES_SQL = """
SELECT *, sum(weight) OVER (ORDER BY city_id) - weight AS lo, sum(weight) OVER (ORDER BY city_id) AS hi,
       sum(weight) OVER () AS total
FROM cities
"""

WEIGHTED_CITY_ASSIGNMENT_SQL = f"""
SELECT i.click_id, o.city_id, o.city_name, o.area
FROM (SELECT DISTINCT click_id FROM adclick_log) i
JOIN ({_CITY_RANGES_SQL}) o
  ON {_h_sql('city', 'i.click_id')} % o.total >= o.lo AND {_h_sql('city', 'i.click_id')} % o.total < o.hi
WHERE o.weight > 0
"""

MOCK_CLICK_LINES_SQL = f"""
SELECT i.click_id,
       concat_ws(' ', i.ts_ms, o.area, o.city_name, 1 + {_h_sql('user', 'i.click_id')} % 6,
                 1 + {_h_sql('ad', 'i.click_id')} % 6) AS line
FROM (SELECT DISTINCT click_id, ts_ms FROM adclick_log WHERE ts_ms IS NOT NULL) i
JOIN ({_CITY_RANGES_SQL}) o
  ON {_h_sql('city', 'i.click_id')} % o.total >= o.lo AND {_h_sql('city', 'i.click_id')} % o.total < o.hi
WHERE o.weight > 0 AND NOT contains(o.city_name, ' ') AND NOT contains(o.area, ' ')
"""

EVEN_AD_FILTER_SQL = "SELECT * FROM adclick_log WHERE ad_id IS NOT NULL AND ad_id % 2 = 0"

ADCLICK_REPLAY_DEDUP_SQL = "SELECT DISTINCT click_id, ts_ms, area, city, user_id, ad_id FROM adclick_log"

KAFKA_TOPIC_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*)::BIGINT AS messages, count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       max("timestamp") AS last_timestamp
FROM kafka_messages GROUP BY topic, "partition"
"""

AD_MESSAGE_DEDUP_SQL = """
SELECT "partition", min("offset") AS "offset", "timestamp", key, value
FROM kafka_messages WHERE topic = 'adclick' GROUP BY "partition", key, value, "timestamp"
"""
