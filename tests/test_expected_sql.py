"""Each job against its expected-result DuckDB SQL, on sf0.01 and on the tables with nulls and repeats."""

import pytest

from skymart.checking import differences
from skymart.plans import ingest, log_reports, mailing, marketing, orders

TABLES = ["visits", "visit_log", "mailing_report", "campaign_lookup"]

CASES = [
    (orders, "orders_mart"),
    (orders, "orders_mart_running"),
    (orders, "route_demand"),
    (orders, "tariff_mix"),
    (orders, "ancillary_attach"),
    (orders, "traffic_source_orders"),
    (orders, "daily_purchases"),
    (orders, "client_orders"),
    (orders, "category_counts"),
    (orders, "purchase_maxima"),
    (orders, "first_route"),
    (orders, "multi_visit_purchases"),
    (orders, "route_passengers"),
    (orders, "mart_mode_differences"),
    (orders, "category_revenue"),
    (orders, "client_booking_groups"),
    (orders, "visit_purchases"),
    (orders, "purchase_lines"),
    (orders, "line_ordinal_running"),
    (orders, "ticket_routes"),
    (orders, "out_of_order_visits"),
    (orders, "purchases_without_pnr"),
    (orders, "purchase_key_parts"),
    (orders, "affiliation_revenue"),
    (orders, "misaligned_visits"),
    (orders, "product_lines"),
    (orders, "unmatched_product_lines"),
    (orders, "visit_goals"),
    (mailing, "mailing_stats"),
    (mailing, "mailing_history_window"),
    (mailing, "mailing_stats_sorted"),
    (mailing, "report_scan"),
    (mailing, "report_projection"),
    (mailing, "report_date_parse"),
    (mailing, "report_counters"),
    (mailing, "report_validation"),
    (mailing, "campaign_tags"),
    (mailing, "lookup_misses"),
    (mailing, "campaign_performance"),
    (mailing, "campaign_attribution"),
    (ingest, "log_scan"),
    (ingest, "log_purchase_visits"),
    (ingest, "log_clean_text"),
    (ingest, "log_parse_arrays"),
    (ingest, "log_quarantine"),
    (ingest, "log_parts_summary"),
    (ingest, "repeated_log_lines"),
    (ingest, "high_water_mark"),
    (ingest, "incremental_window"),
    (ingest, "late_log_rows"),
    (ingest, "visits_dedupe"),
    (ingest, "duplicate_visits"),
    (ingest, "ingest_visits"),
    (ingest, "ingest_visits_rerun"),
    (ingest, "ingest_visits_resume"),
    (ingest, "weekly_refresh"),
    (ingest, "orders_mart_upsert"),
    (ingest, "visit_batch_export_tsv"),
    (ingest, "mailing_stats_export_tsv"),
    (ingest, "weekly_first_load"),
    (orders, "route_tariff_revenue_share"),
    (orders, "repeat_booking_cohorts"),
    (mailing, "stale_mailing_names"),
    (log_reports, "goal_conversion"),
    (log_reports, "first_touch_attribution"),
    (log_reports, "campaign_booking_conversion"),
    (marketing, "abandoned_carts"),
    (marketing, "client_segments"),
    (marketing, "product_bundles"),
    (marketing, "revenue_reconciliation"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_expected_sql_sf001(spark, sf01, module, name):
    df = getattr(module, name)(spark, sf01)
    assert differences(df, getattr(module, name.upper() + "_SQL"), sf01, TABLES) == {}


ODD_CASES = [c for c in CASES if c[1] not in ("ingest_visits_rerun", "visit_batch_export_tsv")]


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[n for _, n in ODD_CASES])
def test_matches_expected_sql_odd_rows(spark, odd, module, name):
    df = getattr(module, name)(spark, odd)
    assert differences(df, getattr(module, name.upper() + "_SQL"), odd, TABLES) == {}
