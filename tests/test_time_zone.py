"""Days and hours are UTC ones whatever the session time zone is."""

from __future__ import annotations

import pytest

from eventflow.plans import clicks, news, sessions

JOBS = [sessions.typed_session_events, sessions.daily_code_counts, sessions.online_time_per_day,
        sessions.online_accounts_per_hour, sessions.approx_active_accounts_per_day,
        clicks.ad_clicks_per_area_city_ad_day, clicks.top_ads_per_area, news.news_per_day,
        news.json_news_fields]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_zone(spark, small_dir, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, job(spark, small_dir).collect()), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        other = sorted(map(tuple, job(spark, small_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_epoch_extremes_give_null_not_failure(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from eventflow.functions.epoch import utc_date_from_seconds, utc_ntz_from_seconds

    df = spark.createDataFrame([(-1,), (0,), (999_999_999_999_999_999,), (-62_135_596_800,)],
                               "s BIGINT")
    got = [tuple(r) for r in df.select(utc_date_from_seconds(F.col("s")),
                                       utc_ntz_from_seconds(F.col("s"))).collect()]
    assert got == [(dt.date(1969, 12, 31), dt.datetime(1969, 12, 31, 23, 59, 59)),
                   (dt.date(1970, 1, 1), dt.datetime(1970, 1, 1)),
                   (None, None),
                   (dt.date(1, 1, 1), dt.datetime(1, 1, 1))]
