"""Each job with expected-result SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from eventflow.plans import clicks, sessions, text

CASES = [
    (sessions.session_code_filter, sessions.SESSION_CODE_FILTER_SQL),
    (sessions.session_next_code, sessions.SESSION_NEXT_CODE_SQL),
    (sessions.account_event_history, sessions.ACCOUNT_EVENT_HISTORY_SQL),
    (sessions.typed_session_events, sessions.TYPED_SESSION_EVENTS_SQL),
    (sessions.daily_code_counts, sessions.DAILY_CODE_COUNTS_SQL),
    (sessions.account_first_last_seen, sessions.ACCOUNT_FIRST_LAST_SEEN_SQL),
    (sessions.session_log_validation_summary, sessions.SESSION_LOG_VALIDATION_SUMMARY_SQL),
    (sessions.session_log_quarantine, sessions.SESSION_LOG_QUARANTINE_SQL),
    (sessions.session_log_dedup, sessions.SESSION_LOG_DEDUP_SQL),
    (sessions.session_csv_round_trip, sessions.SESSION_CSV_ROUND_TRIP_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (clicks.encode_click_lines, clicks.ENCODE_CLICK_LINES_SQL),
    (clicks.ad_click_messages, clicks.AD_CLICK_PUBLISH_SQL),
    (clicks.uniform_id_assignment, clicks.UNIFORM_ID_ASSIGNMENT_SQL),
    (clicks.weighted_city_assignment, clicks.WEIGHTED_CITY_ASSIGNMENT_SQL),
    (clicks.mock_click_lines, clicks.MOCK_CLICK_LINES_SQL),
    (clicks.even_ad_filter, clicks.EVEN_AD_FILTER_SQL),
    (clicks.adclick_replay_dedup, clicks.ADCLICK_REPLAY_DEDUP_SQL),
    (clicks.kafka_topic_offsets, clicks.KAFKA_TOPIC_OFFSETS_SQL),
    (clicks.ad_message_dedup, clicks.AD_MESSAGE_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)
