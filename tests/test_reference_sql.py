"""Queries against DuckDB reference SQL over the same Parquet tables."""

import pytest

from tests.oracle import assert_same
from voltline.plans import can, orders, text_scores

CASES = [
    (text_scores.word_count_job, text_scores.WORD_COUNT_SQL),
    (text_scores.word_count_unicode, text_scores.WORD_COUNT_UNICODE_SQL),
    (text_scores.tokenize_ascii, text_scores.TOKENIZE_ASCII_SQL),
    (text_scores.sum_score_by_team, text_scores.SUM_SCORE_BY_TEAM_SQL),
    (text_scores.user_score_job, text_scores.USER_SCORE_SQL),
    (text_scores.count_parse_errors, text_scores.COUNT_PARSE_ERRORS_SQL),
    (can.feature_plan, can.FEATURE_PLAN_SQL),
    (can.require_columns, can.REQUIRE_COLUMNS_SQL),
    (can.csv_header_profile, can.CSV_HEADER_PROFILE_SQL),
    (orders.unwrap_envelopes, orders.UNWRAP_ENVELOPES_SQL),
    (orders.wrap_envelopes, orders.WRAP_ENVELOPES_SQL),
    (orders.parse_work_logs, orders.PARSE_WORK_LOGS_SQL),
    (orders.lookup_orders, orders.LOOKUP_ORDERS_SQL),
    (orders.find_new_orders, orders.FIND_NEW_ORDERS_SQL),
    (orders.assign_order_ids, orders.ASSIGN_ORDER_IDS_SQL),
    (orders.upsert_orders, orders.UPSERT_ORDERS_SQL),
    (orders.append_order_events, orders.APPEND_ORDER_EVENTS_SQL),
    (orders.work_msg_rejects, orders.WORK_MSG_REJECTS_SQL),
    (orders.scan_order_table, orders.SCAN_ORDER_TABLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(query(spark, d), sql, d)
